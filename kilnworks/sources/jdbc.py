"""Relational databases through Spark's JDBC source and sink.

A relational database can be the load target of the readings and the home
of the customers table. Reads push their filters into the database and can
be split into parallel range scans; writes go in batches through Spark's JDBC
writer. Statements Spark cannot express (DDL with auto-increment and default
columns, a keyed UPDATE from a staging table) run over one JDBC connection on
the driver, so the whole update commits once or not at all.

Statements are written for MySQL 8; pass other DDL for other databases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
  id BIGINT AUTO_INCREMENT PRIMARY KEY,
  sensor_id VARCHAR(50),
  `timestamp` DATETIME,
  temperature_c FLOAT,
  temperature_f FLOAT,
  created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP,
  ds DATE
)
"""

CUSTOMERS_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
  user_id VARCHAR(50) PRIMARY KEY,
  income INT DEFAULT NULL,
  loan_amt INT DEFAULT NULL,
  credit_score INT DEFAULT NULL,
  grade VARCHAR(10) DEFAULT NULL,
  created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP
)
"""

SCORE_UPDATE_SQL = """
UPDATE {target} c JOIN {staging} s ON c.user_id = s.user_id
SET c.credit_score = s.credit_score, c.grade = s.grade
"""


class Database:
    """Connection settings for one database reached over JDBC."""

    def __init__(self, url: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, batch_size: int = 10_000) -> None:
        self.url = url
        self.properties = {k: v for k, v in
                           {"user": user, "password": password, "driver": driver}.items() if v}
        self.batch_size = batch_size

    # -- statements on the driver ---------------------------------------------

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Run statements in one transaction; any error rolls back and raises."""
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    # -- reads ------------------------------------------------------------------

    def read(self, spark: SparkSession, table: str, where: str | None = None,
             partition_column: str | None = None, lower: int | None = None,
             upper: int | None = None, partitions: int = 1) -> DataFrame:
        """Read a table; ``where`` runs inside the database. With a numeric
        ``partition_column`` and bounds the read is split into parallel ranges."""
        source = f"(SELECT * FROM {table} WHERE {where}) AS t" if where else table
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", source)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", lower).option("upperBound", upper)
                      .option("numPartitions", partitions))
        return reader.load()

    # -- writes -----------------------------------------------------------------

    def write(self, df: DataFrame, table: str, mode: str = "append",
              truncate: bool = False) -> None:
        """Write rows in batches; errors fail the job (nothing is swallowed)."""
        writer = (df.write.format("jdbc").mode(mode).option("url", self.url)
                  .option("dbtable", table).option("batchsize", self.batch_size)
                  .option("truncate", "true" if truncate else "false"))
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.save()


def append_readings_to_database(spark: SparkSession, readings: DataFrame, db: Database,
                                table: str = "sensor_readings") -> None:
    """Create the readings table if absent, then append loaded-shape readings;
    the database assigns id and created_at."""
    db.execute(spark, [READINGS_DDL.format(table=table)])
    db.write(readings.select("sensor_id", "timestamp", "temperature_c", "temperature_f", "ds"),
             table)


def update_scores_in_database(spark: SparkSession, scores: DataFrame, db: Database,
                              table: str = "customers",
                              staging: str = "customer_scores_staging") -> None:
    """Stage ``(user_id, credit_score, grade)`` in a database table, then apply
    them to ``table`` in one keyed UPDATE committed once."""
    db.write(scores.select("user_id", "credit_score", "grade"), staging,
             mode="overwrite", truncate=True)
    db.execute(spark, [SCORE_UPDATE_SQL.format(target=table, staging=staging)])


def pending_customers_from_database(spark: SparkSession, db: Database,
                                    table: str = "customers") -> DataFrame:
    """Customers without a score, filtered inside the database."""
    return db.read(spark, table, where="credit_score IS NULL").select(
        "user_id", F.col("income").cast("int"), F.col("loan_amt").cast("int"))
