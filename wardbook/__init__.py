"""wardbook: a community register (households, residents, staff accounts,
meetings and attendance) kept as Spark DataFrames.

The register is read with declared schemas, queried with ordinary DataFrame
operators, and changed by batch (or streaming) jobs that judge every change
request under the register's integrity rules and report one outcome per
request. Nothing here collects table rows to the Spark driver.
"""

from wardbook.schema import TABLES, WRITE_OPS, READ_OPS
from wardbook.sources.tables import Register, load_register, load_table

__all__ = ["TABLES", "WRITE_OPS", "READ_OPS", "Register", "load_register", "load_table"]
