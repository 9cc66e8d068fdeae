"""A parallel reader for senders' CSV files that handles any file size and accounts for every line.

Spark's built-in reader processes a multiline file in a single task, lets an unclosed quote consume the rest of the
file, and applies one header to a whole folder. This reader scans files as lines, parses each against its own header
and stages the result once. Lines are merged only when their quoting and field counts show that they form one record.
Valid lines are stored as parsed fields, without their raw text, and bypass the shuffles that merge the other lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    is_valid_utf8,
    lit,
    ltrim,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from epispark.functions.columns import (
    any_of,
    first_match,
    indicator,
    alias_columns,
    explode_rows,
)
from epispark.functions.csv_records import (
    count_complete_fields,
    record_fields,
    parse_typed_value,
)
from epispark.operators.skew import find_hot_keys, lookup_join, running_totals
from epispark.schemas import DELIVERY_COLUMNS, TEXT
from epispark.sources.file_order import number_lines, scan_lines
from epispark.sources.workspace import checkpoint, checkpoint_and_count, counted_table

LOADED = "loaded"
BAD_NUMBER = "bad_number"
DAMAGED = "damaged"
REPEATED_HEADER = "repeated_header"
EMPTY = "empty"

_BYTE_ORDER_MARK = "\ufeff"
_MAX_COLUMNS = 2_000
# Parquet v2 delta-encodes line counters, IDs and timestamps.
# Staged lines are always scanned in full, so data-skipping statistics would only add overhead.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def read_records(
    spark: SparkSession, path: str, declared_schema: StructType, staging: str
) -> DataFrame:
    """Read a CSV file or folder, returning one row per record or invalid line after each file's header.

    Each row has ``file_name``, the starting ``line_no``, ``row_no`` (the line number across all files, excluding
    headers), ``outcome``, ``raw_line`` and ``fields``. The ``fields`` struct holds the columns of all headers, typed
    by ``declared_schema`` and defaulting to string. The outcome is ``loaded``; ``bad_number`` if a value failed to
    cast and is null; ``damaged`` for a wrong field count, a stray or unclosed quote, or an unparseable ``row_no``
    or ``received_at``; ``repeated_header``; or ``empty``. ``raw_line`` is null for ``loaded`` records.
    """
    lines = scan_lines(spark, path, "\n")
    headers = checkpoint(_read_headers(lines))
    schema = _merge_header_schemas(headers, declared_schema)
    positions = array(
        *(array_position("names", name).cast("int") - 1 for name in schema.names)
    )
    layout_cols = alias_columns(
        names="names",
        places=positions.cast("array<int>"),
        has_blanks=array_contains("names", ""),
    )
    file_layouts = headers.select("path", "file", struct(*layout_cols).alias("form"))
    lines = lookup_join(
        lines.withColumn("path", col("split.file_path")),
        file_layouts,
        "path",
        spread_by="counter",
    )
    lines = lines.select(
        "value",
        "form",
        "counter",
        *alias_columns(split=col("split").withField("file_path", col("file"))),
    )

    parsed = _parse(lines, schema)
    pruned = parsed.withColumn("value", when(_needs_raw_text(), col("value")))
    staged, counts = counted_table(
        pruned,
        staging,
        _COMPACT_PARQUET_OPTIONS,
        quoted="quoting IS NOT NULL",
        turning="quoting.turns",
    )
    records = number_lines(staged.withColumn("file", col("split.file_path")))
    if counts["turning"] > 1:
        multiline_index = checkpoint(_find_multiline_records(records, counts["quoted"]))
        records = _assemble_records(
            records, multiline_index, file_layouts.drop("path"), schema, staging
        )
    records = lookup_join(
        records, headers.select("file", "file_name"), "file", spread_by="line_id"
    )
    raw_line = when(col("outcome") != LOADED, _strip_line_ending())
    derived_cols = alias_columns(
        row_no=col("line_id") - col("file_no"), raw_line=raw_line
    )
    return records.where("line_no > 1").select(
        "file_name", "line_no", *derived_cols, "outcome", "fields"
    )


def _strip_line_ending() -> Column:
    return expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")


def _header_names() -> Column:
    return record_fields(ltrim(_strip_line_ending(), lit(_BYTE_ORDER_MARK)))


def _read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column names and a surrogate key, ``file``, that follows ``path`` order.

    The key replaces the path in staged lines. ``collect_set`` makes Spark use hash aggregation;
    with ``min_by`` alone it would sort all lines.
    """
    first_splits = lines.where("split.file_block_start = 0").groupBy(
        col("split.file_path").alias("path")
    )
    first_lines = first_splits.agg(
        *alias_columns(
            value=min_by("value", "counter"), file_name=collect_set("file_name")[0]
        )
    )
    header_cols = alias_columns(
        file=monotonically_increasing_id(), names=_header_names()
    )
    return first_lines.orderBy("path").select("path", "file_name", *header_cols)


def _merge_header_schemas(
    headers: DataFrame, declared_schema: StructType
) -> StructType:
    """Merge all headers into one schema, in order of first appearance. Raises ``ValueError`` on an invalid header."""
    names = array_remove("names", "")
    has_known_column = (
        arrays_overlap(names, lit(declared_schema.names))
        if declared_schema.names
        else size(names) > 0
    )
    is_header = coalesce(
        has_known_column & (names == array_distinct(names)), lit(False)
    )
    occurrences = headers.select(
        "path",
        is_header.alias("is_header"),
        posexplode_outer(names).alias("place", "name"),
    )
    first_occurrences = occurrences.groupBy("name").agg(
        F.min(struct("is_header", "path", "place")).alias("first")
    )
    columns = first_occurrences.orderBy("first").take(_MAX_COLUMNS + 1)
    if not columns:
        raise ValueError("table has no rows, not even a header")
    if not columns[0].first.is_header:
        raise ValueError(
            f"{columns[0].first.path} does not start with a header of distinct, known columns"
        )
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(f"the headers name more than {_MAX_COLUMNS} columns")
    return StructType(
        [
            (
                declared_schema[name]
                if name in declared_schema.names
                else StructField(name, TEXT)
            )
            for name, _ in columns
        ]
    )


def _parse(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``value`` as a complete record, adding ``quoting``, ``fields``, ``spelling`` and ``outcome``.

    Each projection copies the row and ``form`` is larger than most lines, so the first one extracts the parts needed.
    """
    raw_cols = {
        field.name: expr(f"nullif(get(texts, get(places, {i})), '')")
        for i, field in enumerate(schema)
    }
    typed_cols = {
        field.name: parse_typed_value(raw_cols[field.name], field.dataType)
        for field in schema
    }
    cast_inputs = {
        field.name: col(f"spelling.field_{i}")
        for i, field in enumerate(schema)
        if field.dataType != TEXT
    }
    cast_failed = {
        name: text.isNotNull() & col("fields")[name].isNull()
        for name, text in cast_inputs.items()
    }
    outcome_conditions = {
        EMPTY: r"value IN ('', '\r')",
        REPEATED_HEADER: "is_header",
        DAMAGED: expr("n_texts IS DISTINCT FROM width")
        | any_of(cast_failed[name] for name in cast_inputs if name in DELIVERY_COLUMNS),
        BAD_NUMBER: any_of(cast_failed.values()),
    }
    temp_cols = {
        "texts": record_fields("line"),
        "is_header": expr("contains(value, form.names[0])")
        & (_header_names() == col("form.names")),
        "width": size("form.names"),
        "places": col("form.places"),
        "names_with_blanks": when(col("form.has_blanks"), col("form.names")),
    }
    parsed_cols = {
        "fields": struct(*alias_columns(**typed_cols)),
        "spelling": _spelling(raw_cols, schema),
    }
    return (
        lines.withColumn("line", _strip_line_ending())
        .withColumns(temp_cols | {"quoting": _quote_state()})
        .withColumns(parsed_cols | {"n_texts": array_size("texts")})
        .withColumn("outcome", first_match(outcome_conditions, LOADED))
        .drop("form", "line", "n_texts", *temp_cols)
    )


def _spelling(raw_cols: Mapping[str, Column], schema: StructType) -> Column:
    """Capture what parsing discards: the raw text of non-string values, unnamed columns and the line ending."""
    cast_inputs = {
        f"field_{i}": raw_cols[field.name]
        for i, field in enumerate(schema)
        if field.dataType != TEXT
    }
    unnamed_values = zip_with(
        "names_with_blanks", "texts", lambda name, text: when(name == "", text)
    )
    return struct(
        *alias_columns(
            **cast_inputs, unnamed=unnamed_values, crlf=col("value").endswith("\r")
        )
    )


def _reconstruct_line(schema: StructType) -> Column:
    """Reconstruct the exact text of a valid, unquoted line from its ``fields`` and ``spelling``."""
    raw_cols = (
        (
            col("fields")[field.name]
            if field.dataType == TEXT
            else col(f"spelling.field_{i}")
        )
        for i, field in enumerate(schema)
    )
    values_by_name = map_from_arrays(lit(schema.names), array(*raw_cols))
    ordered_values = transform(
        "form.names",
        lambda name, i: coalesce(values_by_name[name], get("spelling.unnamed", i)),
    )
    return concat(
        array_join(ordered_values, ",", ""),
        when(col("spelling.crlf"), "\r").otherwise(""),
    )


def _needs_raw_text() -> Column:
    """Flag lines that may be quarantined, and possible multiline parts that ``_reconstruct_line`` cannot rebuild."""
    return (
        (col("outcome") != LOADED)
        | col("quoting.as_later").isNotNull()
        | ~is_valid_utf8("value")
    )


def _quote_state() -> Column:
    """Summarize a line with quotes: whether it toggles the quote state (``turns``) and how many fields it completes."""
    line = _strip_line_ending()
    state_cols = alias_columns(
        turns=regexp_count(line, lit('"')) % 2 == 1,
        as_first=count_complete_fields(line),
        as_later=count_complete_fields(concat(lit('"'), line)),
        width=size("form.names"),
    )
    return when(col("value").contains('"'), struct(*state_cols))


def _find_multiline_records(lines: DataFrame, num_quoted: int) -> DataFrame:
    """Map each ``line_id`` in a multiline record to the record's ``first_line``, without reading the raw text.

    A multiline record runs from one line that toggles the quote state to the next, is validly quoted throughout and
    matches the header's field count. If a line could end one record and start another, the earlier takes precedence.
    """
    quoted_lines = lines.where("quoting IS NOT NULL").select(
        "file_no", "line_id", "quoting.*"
    )
    hot_keys = find_hot_keys(quoted_lines, ["file_no"], num_quoted)
    toggle_counts = running_totals(
        quoted_lines, ["file_no"], ["line_id"], {"turn": indicator("turns")}, hot_keys
    )
    continuation_cols = {
        "span": col("turn") - indicator("turns"),
        "ended": "as_later",
        "applies": lit(True),
    }
    opening_cols = {"span": "turn", "ended": "as_first", "applies": "turns"}
    span_lines = toggle_counts.select(
        "*", explode_rows([continuation_cols, opening_cols])
    ).where("applies")
    is_record = expr(
        "count_if(turns) = 2 AND count(ended) = count(*) AND sum(ended) = max(width)"
    )
    spans = span_lines.groupBy("file_no", "span").agg(
        *alias_columns(
            first_line=F.min("line_id"), last_line=F.max("line_id"), is_record=is_record
        )
    )
    ranked = running_totals(
        spans.where("is_record"), ["file_no"], ["span"], {"rank": lit(1)}, hot_keys
    )
    chains = checkpoint(ranked.withColumn("chain", col("span") - col("rank")))
    hot_keys = find_hot_keys(chains, ["file_no", "chain"], num_quoted)
    records = running_totals(
        chains, ["file_no", "chain"], ["span"], {"link": lit(1)}, hot_keys
    ).where("link % 2 = 1")
    return records.select(
        "first_line", explode(sequence("first_line", "last_line")).alias("line_id")
    )


def _assemble_records(
    lines: DataFrame,
    multiline_index: DataFrame,
    file_layouts: DataFrame,
    schema: StructType,
    staging: str,
) -> DataFrame:
    """Return the staged lines, replacing those in ``multiline_index`` with their assembled records.

    Valid lines are joined only against false positives: lines inside a quoted value that parse as valid records.
    The rest are reparsed from their raw text, because selecting their fields would decode the fields of every line.
    """
    valid_lines = lines.where("value IS NULL")
    raw_lines = lines.where("value IS NOT NULL")
    false_positives, num_false_positives = checkpoint_and_count(
        multiline_index.join(raw_lines, "line_id", "left_anti")
    )
    tagged_lines = lookup_join(
        raw_lines, multiline_index, "line_id", "left", spread_by=None
    )
    if num_false_positives:
        valid_lines = lookup_join(
            valid_lines, false_positives, "line_id", "left", spread_by=None
        )
        embedded_lines = lookup_join(
            valid_lines.where("first_line IS NOT NULL"),
            file_layouts,
            "file",
            spread_by="line_id",
        )
        tagged_lines = tagged_lines.unionByName(
            embedded_lines.withColumn("value", _reconstruct_line(schema)).drop("form")
        )
        valid_lines = valid_lines.where("first_line IS NULL")
    multiline_records = _join_lines(tagged_lines.where("first_line IS NOT NULL"))
    raw_records = (
        tagged_lines.where("first_line IS NULL")
        .select(multiline_records.columns)
        .union(multiline_records)
    )
    output_cols = [
        "file",
        "file_no",
        "line_no",
        "line_id",
        "value",
        "outcome",
        "fields",
    ]
    parsed = _parse(
        lookup_join(raw_records, file_layouts, "file", spread_by="line_id"), schema
    )
    staged, _ = counted_table(
        parsed.select(output_cols), staging, _COMPACT_PARQUET_OPTIONS
    )
    return (
        valid_lines.withColumn("outcome", lit(LOADED)).select(output_cols).union(staged)
    )


def _join_lines(lines: DataFrame) -> DataFrame:
    ordered_values = sort_array(collect_list(struct("line_id", "value")))["value"]
    grouped = lines.groupBy("first_line", "file_no", "file")
    records = grouped.agg(
        *alias_columns(line_no=F.min("line_no"), value=array_join(ordered_values, "\n"))
    )
    return records.withColumnRenamed("first_line", "line_id")
