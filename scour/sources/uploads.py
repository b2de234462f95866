"""Uploaded delimited files stored as one row per physical line (bytes):
source audit, encoding choice, header names and the long cell table.

Lines of a file are never gathered into one row or one task: the encoding is
a per-file aggregate, the header is the (small) first line of each file joined
back to its data lines, and fields are split with a regular expression per
line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.functions import text as X
from scour.operators.ordering import top_k_per_group
from scour.operators.profile import analysis_type, cleaning_type, text_facts

SUPPORTED_EXTENSIONS = ["csv", "xlsx", "xls"]
# Field texts read as missing when a file is parsed (pandas' default NA strings).
NA_VALUES = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
_BOM = bytes.fromhex("efbbbf")
# One field after a leading comma: a double-quoted field ("" is a quote) or a run of non-commas.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def encodings(lines: DataFrame) -> DataFrame:
    """Per file: lines that are not valid UTF-8, the chosen encoding (UTF-8 when
    every line is valid, else Latin-1) and whether line 1 starts with a BOM."""
    bom = F.when(F.col("line_no") == 1, F.substring("raw", 1, 3) == F.lit(_BOM))
    g = lines.groupBy("file_name").agg(
        F.count_if(~F.is_valid_utf8("raw")).alias("invalid_lines"),
        F.coalesce(F.max(bom), F.lit(False)).alias("has_bom"))
    return g.select("file_name",
                    F.when(F.col("invalid_lines") == 0, "utf-8").otherwise("latin-1").alias("encoding"),
                    "invalid_lines", "has_bom")


def content_fingerprint(lines: DataFrame) -> DataFrame:
    """Per file: line count, bytes and a 128-bit order-aware fingerprint of its
    lines (two independent sums of 64-bit hashes of (line_no, bytes)), so files
    with the same content are found by grouping, without pairing files."""
    h1 = F.xxhash64(F.lit("a"), "line_no", "raw").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("b"), "raw", "line_no").cast("decimal(38,0)")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.length("raw")).cast("long").alias("byte_count"),
        F.count_if((F.col("line_no") > 1) & (F.length("raw") > 0)).alias("data_lines"),
        F.max("uploaded_at").alias("uploaded_at"), F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2"))


def file_audit(lines: DataFrame) -> DataFrame:
    """Source audit per file before parsing: extension, size, lines, data
    lines, support status and how many other files carry the same bytes."""
    f = content_fingerprint(lines).withColumn("extension", X.file_extension(F.col("file_name")))
    same = f.groupBy("line_count", "fp1", "fp2").agg(F.count(F.lit(1)).alias("__k"))
    j = f.join(same, ["line_count", "fp1", "fp2"])
    status = (F.when(~F.col("extension").isin(SUPPORTED_EXTENSIONS), "unsupported_format")
              .when(F.col("byte_count") == 0, "empty").otherwise("ok"))
    return j.select("file_name", "extension", "line_count", "byte_count", "data_lines",
                    status.alias("status"), (F.col("__k") - 1).alias("same_content_files"), "uploaded_at")


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Lines as text in their file's encoding, BOM removed from line 1."""
    enc = encodings(lines).select("file_name", "encoding")
    j = lines.join(enc, "file_name")
    text = F.when(F.col("encoding") == "utf-8", F.decode("raw", "UTF-8")).otherwise(
        F.decode("raw", "ISO-8859-1"))
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)
    return j.select("file_name", "line_no", text.alias("text"), F.length("raw").alias("bytes"))


def split_fields(text: Column) -> Column:
    """Comma-separated fields of one line; double-quoted fields may hold commas
    and a doubled quote stands for one."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        F.startswith(f, F.lit('"')) & F.endswith(f, F.lit('"')) & (F.length(f) >= 2),
        F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def header_cells(decoded: DataFrame) -> DataFrame:
    """One row per file and header position with the header text."""
    h = decoded.where(F.col("line_no") == 1).select("file_name", split_fields(F.col("text")).alias("f"))
    return h.select("file_name", F.posexplode("f").alias("p", "original")).select(
        "file_name", (F.col("p") + 1).cast("int").alias("position"), "original")


def _suffix_repeats(cells: DataFrame, name: str, out: str, fmt: str) -> DataFrame:
    """Left to right within a file, a name seen k times before gets ``fmt % k``.
    The window runs over one header's cells."""
    from pyspark.sql import Window as W
    k = F.row_number().over(W.partitionBy("file_name", name).orderBy("position")) - 1
    return cells.withColumn(out, F.when(k == 0, F.col(name)).otherwise(
        F.concat(F.col(name), F.format_string(fmt, k))))


def header_names(lines: DataFrame) -> DataFrame:
    """Header names of every file as unique snake case, with the naming-rule check."""
    cells = header_cells(decoded_lines(lines)).withColumn("snake_name", X.snake_case("original"))
    named = _suffix_repeats(cells, "snake_name", "final_name", "_%d")
    return named.select("file_name", "position", "original", "snake_name", "final_name",
                        (~F.col("original").rlike(X.SNAKE_RULE)).alias("name_issue"),
                        (F.col("final_name") != F.col("original")).alias("changed"))


def column_names(decoded: DataFrame) -> DataFrame:
    """Header of each file as column names: repeats get '.1', '.2'."""
    return _suffix_repeats(header_cells(decoded), "original", "column_name", ".%d")


def with_extension(lines: DataFrame, extensions: list[str]) -> DataFrame:
    return lines.where(X.file_extension(F.col("file_name")).isin(list(extensions)))


def cells(lines: DataFrame, extensions: list[str] = ("csv",)) -> DataFrame:
    """Long cell table of the readable files: one row per data line and header
    position, named by the header (repeats get '.1', '.2'); missing trailing
    fields and the NA texts give null."""
    dec = decoded_lines(with_extension(lines, extensions))
    header = column_names(dec)
    names = header.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("header"))
    data = dec.where((F.col("line_no") > 1) & (F.col("bytes") > 0)).select(
        "file_name", "line_no", split_fields(F.col("text")).alias("fields"))
    j = data.join(names, "file_name")
    long = j.select("file_name", F.col("line_no").alias("row_no"), "fields",
                    F.explode("header").alias("h"))
    value = F.try_element_at(F.col("fields"), F.col("h.position"))
    value = F.when((value == "") | value.isin(NA_VALUES), F.lit(None).cast("string")).otherwise(value)
    return long.select("file_name", "row_no", F.col("h.position").alias("position"),
                       F.col("h.column_name").alias("column_name"), value.alias("value"))


COLUMN = ["file_name", "position"]


def profile_uploads(header: DataFrame, cells: DataFrame, samples: int = 5) -> DataFrame:
    """Per file and header position: cells, missing and distinct values, inferred type and
    the first ``samples`` values in line order. Columns without data lines are listed too."""
    facts = text_facts(cells, COLUMN, "value").withColumn("inferred_type", cleaning_type())
    first = top_k_per_group(cells.where(F.col("value").isNotNull()).select(*COLUMN, "row_no", "value"), COLUMN, ["row_no"], samples)
    shown = first.groupBy(*COLUMN).agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("first"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return header.join(facts, COLUMN, "left").join(shown, COLUMN, "left").select(
        *COLUMN, "column_name", count(F.col("rows")).alias("total_count"),
        count(F.col("rows") - F.col("non_null")).alias("missing_count"), count(F.col("distinct_count")).alias("distinct_count"),
        F.coalesce("inferred_type", F.lit("text")).alias("inferred_type"),
        F.coalesce(F.transform("first", lambda x: x["value"]), F.array().cast("array<string>")).alias("sample_values"))


def typed_cells(cells: DataFrame) -> DataFrame:
    """The cell table with each file's columns classified, and the numbers of numeric and
    the dates of date columns read."""
    types = text_facts(cells, COLUMN, "value").select(*COLUMN, analysis_type().alias("column_type"))
    is_a = lambda kind, value: F.when(F.col("column_type") == kind, value)
    return cells.join(types, COLUMN).select(
        "file_name", "row_no", "position", "column_name", "value", "column_type",
        is_a("numeric", X.to_number("value")).alias("number_value"), is_a("date", X.parse_date_text("value")).alias("date_value"))


def cleaned_cells(cells: DataFrame, names: DataFrame) -> DataFrame:
    """The cell table with texts trimmed and repaired and columns named by ``names`` (file_name, position,
    final_name). A column of a file of which at least half of the present values look like money is_currency;
    its values are also read as amount."""
    repaired = cells.withColumn("repaired", X.repair_mojibake(X.trim_space("value")))
    money = repaired.groupBy(*COLUMN).agg(((F.count("repaired") > 0) & (
        F.count_if(X.is_currency_text("repaired")) >= 0.5 * F.count("repaired"))).alias("is_currency"))
    return repaired.join(money.join(names, COLUMN), COLUMN).select(
        "file_name", "row_no", "position", F.col("final_name").alias("column_name"), F.col("repaired").alias("value"), "is_currency",
        F.when(F.col("is_currency"), X.parse_currency("repaired")).alias("amount"))


def file_metrics(cells: DataFrame) -> DataFrame:
    """Per file: rows, columns, missing values, and rows that repeat all values of another. Rows are compared by two
    independent sums of hashes of their cells, so that no row is put together."""
    code = lambda seed: F.sum(F.xxhash64(F.lit(seed), "position", "value").cast("decimal(38,0)"))
    rows = cells.groupBy("file_name", "row_no").agg(code("a").alias("a"), code("b").alias("b"), F.count("*").alias("cells"),
                                                    F.count_if(F.col("value").isNull()).alias("missing"))
    return rows.groupBy("file_name", "a", "b").agg(F.count("*").alias("n"), F.max("cells").alias("cells"), F.sum("missing").alias("missing")).groupBy(
        "file_name").agg(F.sum("n").alias("rows"), F.max("cells").alias("columns"), F.sum("missing").alias("missing_values"),
                         F.sum(F.col("n") - 1).alias("duplicate_rows"))
