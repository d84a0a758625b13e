"""CSV file ingestion. Malformed lines are quarantined and never fail the load."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from staymart import schema
from staymart.functions.csv_fields import split_fields, try_cast_field
from staymart.operators.frames import code_boundary
from staymart.runtime import map_concurrently
from staymart.sources.files import Location
from staymart.sources.scratch import materialized
from staymart.sources.warehouse import RAW, Warehouse

# Maps each source dataset to its raw table name and schema.
DATASETS = {
    "train": ("train_log", schema.TRAIN),
    "test": ("test_log", schema.TEST),
    "destinations": ("destinations", schema.DESTINATIONS),
}
LOADED = "loaded"
COMPLETE = "already_complete"
ABSENT = "no_source"


def read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read lines recursively from `paths`, each with its source file and block start offset."""
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS block",
        "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line",
    )


def parse_lines(lines: DataFrame, declared: StructType) -> DataFrame:
    """Parse `line` by position into the declared columns, setting `problem` if the line must be rejected.

    Empty fields become null, short lines are padded with nulls, and extra fields are ignored.
    """
    text_exprs = (
        f"nullif(get(_fields, {index}), '') AS _text_{name}"
        for index, name in enumerate(declared.names)
    )
    typed_columns = {
        field.name: try_cast_field(F.col(f"_text_{field.name}"), field.dataType)
        for field in declared
    }
    cast_checks = (
        f"WHEN {name} IS NULL AND _text_{name} IS NOT NULL THEN 'bad {name}'"
        for name in declared.names
    )
    return (
        lines.withColumn("_fields", split_fields(F.col("line")))
        .selectExpr(*lines.columns, *text_exprs)
        .transform(code_boundary)
        .withColumns(typed_columns)
        .withColumn(
            "problem",
            F.expr(f"CASE WHEN line = '' THEN 'empty' {' '.join(cast_checks)} END"),
        )
        .select(*lines.columns, *declared.names, "problem")
    )


@contextmanager
def sorted_out(
    lines: DataFrame, declared: StructType
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the output of `read_lines` once and yield the valid rows and rejected lines, excluding headers.

    Lines within a block are read in order, so a line number is the position in the block plus the line count
    of the file's preceding blocks. This avoids processing a whole file in a single task.
    """
    parsed_df = parse_lines(
        lines.withColumn("place", F.monotonically_increasing_id()), declared
    )
    with materialized(
        parsed_df.withColumn("line", F.expr("if(problem IS NULL, NULL, line)"))
    ) as materialized_df:
        cumulative_lines = F.sum(F.count("*")).over(
            Window.partitionBy("source_file").orderBy("block")
        )
        blocks = materialized_df.groupBy("source_file", "block").agg(
            (cumulative_lines - F.max("place")).alias("shift")
        )
        with materialized(blocks) as line_offsets:
            data_rows = (
                materialized_df.join(line_offsets, ["source_file", "block"])
                .withColumn("line_no", F.expr("place + shift"))
                .filter("line_no > 1")
            )
            yield (
                data_rows.filter("problem IS NULL").select(
                    *declared.names, "source_file"
                ),
                data_rows.filter("problem IS NOT NULL").select(
                    "source_file", "line_no", "problem", "line"
                ),
            )


def ingest_csv(landing_dir: str, warehouse: Warehouse) -> dict[str, str]:
    """Load each dataset from the files in `landing_dir` prefixed with its name, and return its load status.

    Idempotent: a dataset is skipped if its raw table is already complete or it has no source files.
    """

    def load_dataset(dataset: str) -> str:
        table_name, table_schema = DATASETS[dataset]
        if warehouse.table(RAW, table_name).exists():
            warehouse.register(RAW, table_name)
            return COMPLETE
        paths = Location(warehouse.spark, landing_dir).glob(f"{dataset}*")
        if not paths:
            return ABSENT
        with sorted_out(read_lines(warehouse.spark.read, paths), table_schema) as (
            valid_df,
            rejected_df,
        ):
            # Write the raw table last, because its existence marks the dataset as complete.
            warehouse.write(RAW, f"{table_name}_quarantine", rejected_df)
            warehouse.write(RAW, table_name, valid_df.drop("source_file"))
        return LOADED

    return map_concurrently(warehouse.spark, DATASETS, load_dataset)
