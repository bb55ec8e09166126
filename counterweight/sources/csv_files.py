"""Read and write CSV datasets, preserving field values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from counterweight.functions.numbers import nan_to_null
from counterweight.sources import files

# RFC 4180: include a header row, escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, quote_all: bool = False) -> str:
    """Write one CSV file per partition, each with a header, overwriting any previous export. Return the path.

    Null and NaN are both written as empty fields.
    """
    # Reference columns by position, because a user-supplied header may contain duplicate names.
    positional_df = rows.toDF(
        *(f"_c{position}" for position in range(len(rows.columns)))
    )
    export_df = positional_df.selectExpr(
        *(
            nan_to_null(name) if dtype == "double" else name
            for name, dtype in positional_df.dtypes
        )
    )
    writer = export_df.toDF(*rows.columns).write.options(
        **_CSV_OPTIONS, quoteAll=quote_all
    )
    writer.mode("overwrite").csv(files.claim_output_path(rows.sparkSession, path))
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files. Without a schema, all columns are read as strings.

    Reading fails if a file's header does not match the schema. Set ``multiline`` if fields contain line breaks; Spark
    then reads each file in a single task.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    )
    return (reader.schema(schema) if schema else reader).csv(str(path))
