"""JSON-array files: the landing format of the paged record feed and of exports.

Each file holds one top-level JSON array of objects.  The reader cuts files at
closing braces instead of line ends, so Spark deals one large array, even one
without line breaks, to many tasks.  A piece that holds just one opening brace
outside quotes is a whole record.  Files with other pieces (nested objects,
braces inside texts) have their records put together again, split by split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidata.session import reliable_checkpoint, scratch_dir

_ESCAPED = r"\\."
# A record up to its closing brace, and the end of an array, both without their quoted strings.
_FLAT_RECORD = r'^\s*[\[,]\s*\{[^{"]*$'
_ARRAY_END = r"^\s*\[?\s*\]\s*$"


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text before each closing brace, and after the last, with its file, split and place in there."""
    return spark.read.option("lineSep", "}").text(path).select(
        F.col("value").alias("_text"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _file_forms(spark: SparkSession, path: str) -> DataFrame:
    """Per file: whether it opens and closes an array, whether each piece is one record, and where the last piece is."""
    bare = F.regexp_replace(F.regexp_replace("_text", _ESCAPED, ""), '"[^"]*"', "")
    marked = _pieces(spark, path).select(
        "_path",
        F.struct("_split", "_row").alias("_place"),
        F.col("_text").rlike(r"^\s*\[").alias("_opens"),
        F.col("_text").rlike(r"\]\s*$").alias("_closes"),
        bare.rlike(_FLAT_RECORD).alias("_record"),
        bare.rlike(_ARRAY_END).alias("_end"),
    )
    return marked.groupBy("_path").agg(
        F.min_by("_opens", "_place").alias("opens"),
        F.max_by("_closes", "_place").alias("closes"),
        (F.max_by("_end", "_place") & (F.count_if(~F.col("_record")) == 1) & (F.count_if("_opens") == 1)).alias("flat"),
        F.max("_place").alias("_last"),
    )


def _with_running_sum(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """`pieces` with `value` and, as `<name>_sum`, its sum from the start of the file up to and including the piece.

    Splits are summed first, so no task holds more than one split's texts.
    """
    valued = reliable_checkpoint(pieces.withColumn(name, value))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = valued.groupBy("_path", "_split").agg(F.sum(name).alias("_sum")).select(
        "_path", "_split", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    in_split = Window.partitionBy("_path", "_split").orderBy("_row")
    return valued.join(starts, ["_path", "_split"]).withColumn(
        f"{name}_sum", F.col("_start") + F.sum(name).over(in_split)).drop("_start")


def _rejoined_records(pieces: DataFrame) -> DataFrame:
    """Whole records of files in which a closing brace need not end one.

    An odd number of quotes up to a brace means that it belongs to a text; as
    many closing as opening braces outside texts mean that a record ends.
    """
    unescaped = F.regexp_replace("_text", _ESCAPED, "")
    is_last = F.struct("_split", "_row") == F.col("_last")
    quoted = _with_running_sum(pieces, F.length(F.regexp_replace(unescaped, '[^"]', "")), "quotes")
    starts_in_text = (F.col("quotes_sum") - F.col("quotes")) % 2 == 1
    opening_quote = F.when(starts_in_text, '"').otherwise("")
    outside = F.regexp_replace(F.concat(opening_quote, unescaped), '"[^"]*("|$)', "")
    closes = F.when(is_last | (F.col("quotes_sum") % 2 == 1), 0).otherwise(1)
    nested = _with_running_sum(quoted, F.length(F.regexp_replace(outside, "[^{]", "")) - closes, "depth")
    ended = _with_running_sum(nested, F.when((closes == 1) & (F.col("depth_sum") == 0), 1).otherwise(0), "ends")
    part = F.struct("_split", "_row", F.concat("_text", F.when(is_last, "").otherwise("}")).alias("_text"))
    parts = ended.groupBy("_path", (F.col("ends_sum") - F.col("ends")).alias("_earlier")).agg(
        F.sort_array(F.collect_list(part)).alias("_parts"))
    text = F.array_join("_parts._text", "")
    # Only the first record follows the array's opening bracket; any other bracket there is left for the parser to refuse.
    start = F.when(F.col("_earlier") == 0, r"^\s*\[").otherwise(r"^\s*,")
    return parts.where(~text.rlike(_ARRAY_END)).select(F.regexp_replace(text, start, "").alias("_text"))


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every JSON-array file under `path`, parsed with `schema`.

    Absent fields become null; nothing is capped.  A file whose top level is
    not an array, one of white space included, raises an error naming the
    file, and so does an array without an end; Spark skips files of no bytes.
    Files are read once for their form and once for their records.
    """
    forms = reliable_checkpoint(_file_forms(spark, path))
    bad = forms.where(~F.col("opens") | ~F.col("closes")).first()
    if bad is not None:
        raise ValueError(f"{'array without an end' if bad.opens else 'top level is not an array'} in JSON file {bad._path}")
    pieces = _pieces(spark, path)
    mixed = forms.where(~F.col("flat")).select("_path", "_last")
    any_mixed = not mixed.isEmpty()
    flat = pieces.join(mixed, "_path", "left_anti") if any_mixed else pieces
    record = F.concat(F.regexp_replace("_text", r"^\s*[\[,]", ""), F.lit("}"))
    records = flat.where(F.col("_text").contains("{")).select(record.alias("_text"))
    if any_mixed:
        records = records.unionByName(_rejoined_records(pieces.join(mixed, "_path")))
    return records.select(F.from_json("_text", schema, {"mode": "FAILFAST"}).alias("r")).select("r.*")


def in_even_parts(rows: DataFrame, part_bytes: int = 16 * 1024 * 1024) -> DataFrame:
    """`rows`, read back from files as large as the rows are in memory.

    A compressed table unfolds to many times its size, and a task that moves
    rows may hold all of its own.  Uncompressed files are dealt to tasks by
    their true size, in parts of about `part_bytes`.
    """
    path = scratch_dir(rows.sparkSession, "even-parts")
    plain = {"compression": "none", "parquet.enable.dictionary": "false", "parquet.block.size": part_bytes}
    rows.write.options(**plain).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_arrays(df: DataFrame, path: str, file_key=None, order_by=None, tasks: int | None = None) -> None:
    """Write `df` as JSON-array files: one file, holding one array, per file key.

    `file_key` decides which rows share a file: a column name of `df` (left
    out of the objects) or a Column expression; by default all rows share
    one file.  `order_by` (plain ascending Columns) orders the records inside
    each array.  Null fields are omitted from the objects and timestamps are
    ISO-8601 UTC text.  Rows are clustered by key and a window numbers them
    within their key, so every key's array is opened, separated and closed in
    one pass on the JVM; each key becomes its own folder `_file=<key>`
    holding one file.  Keys should be page-sized: a key's rows are written by
    one task.  `tasks` says how many tasks share the keys; let it grow with the
    rows, since a task sorts all of its own.  Such rows are first written in
    even parts, so that no task holds all that it read.  By default Spark chooses.
    """
    if isinstance(file_key, str):
        key, fields = F.col(file_key), [c for c in df.columns if c != file_key]
    else:
        key, fields = (F.lit(0) if file_key is None else file_key), list(df.columns)
    order = list(order_by) if order_by else [F.lit(0)]
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    keyed = df.select(
        key.alias("_file"),
        F.to_json(F.struct(*fields), options).alias("_json"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
    )
    within = Window.partitionBy("_file").orderBy(*[F.col(f"_o{i}") for i in range(len(order))], "_json")
    dealt = in_even_parts(keyed).repartition(tasks, "_file") if tasks else keyed.repartition("_file")
    numbered = dealt.select(
        "_file",
        "_json",
        F.row_number().over(within).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy("_file")).alias("_n"),
    )
    opener = F.when(F.col("_i") == 1, F.lit("[")).otherwise(F.lit(","))
    closer = F.when(F.col("_i") == F.col("_n"), F.lit("]")).otherwise(F.lit(""))
    lines = numbered.select("_file", "_i", F.concat(opener, F.col("_json"), closer).alias("value"))
    ordered = lines.sortWithinPartitions("_file", "_i").select("_file", "value")
    ordered.write.mode("error").partitionBy("_file").text(path)
