"""Settings that a session gets from the library."""

from wardbook.session import configure

JOINED_UP_TO = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_stay_small_unless_the_session_chooses_a_size(spark):
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(JOINED_UP_TO, "32m")
    assert configure(fresh).conf.get(JOINED_UP_TO) == "8m"
    assert configure(own).conf.get(JOINED_UP_TO) == "32m"
