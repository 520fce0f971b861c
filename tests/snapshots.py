"""Small snapshot tables for tests."""

from caseport.sources.snapshots import SCHEMAS


def table(spark, name, rows):
    """Rows given by column; columns left out are null."""
    columns = [part.strip().split(" ")[0].split(":")[0] for part in spark.createDataFrame([], SCHEMAS[name]).columns]
    return spark.createDataFrame([tuple(row.get(column) for column in columns) for row in rows], SCHEMAS[name])
