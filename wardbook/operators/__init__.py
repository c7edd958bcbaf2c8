"""Register operators: queries, integrity checks, change judging and applying, referential actions, exact replay."""
