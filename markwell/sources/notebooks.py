"""Notebook files to ordered cells, in three formats, with built-in expressions only.

A file row becomes one ``cells`` array (``struct<cell_no, cell_type, source>``) in a
single projection, so parsing never shuffles and a file's cells stay together; the
cell table, the contexts and the ablations all derive from that array.

Formats:

* version-4 notebook JSON (optionally base64): parsed with a declared schema; a cell's source
  is a string or a list of strings (concatenated);
* percent format (content starts with ``# %% [``): a cell starts at each
  ``# %% [code]`` or ``# %% [markdown]`` line; markdown lines lose a leading ``# ``;
* commented source: line 1 is a banner; cells are split at ``-- COMMAND ----------`` /
  ``# COMMAND ----------`` lines; a leading ``DBTITLE`` line is dropped; a cell whose
  first line is ``<c> MAGIC %md`` (or ``%md-sandbox``) is markdown and its lines lose
  the ``<c> MAGIC`` prefix and one following space.

Every source loses its leading and trailing blank lines.  Empty files and
undecodable base64 or JSON are reported with a reason instead of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwell.operators.enrich import join_small


_LEADING_BLANK = r"^[ \t\r\n]*\n"
# starts only where white space starts, so a long run of blank lines is read once
_TRAILING_BLANK = r"(?<![ \t\r\n])([ \t\r]*+)\n[ \t\r\n]*+\z"
_COMMAND = r"(?m)^(?:--|#) COMMAND ----------[ \t]*\r?$"
_PERCENT = r"(?m)^# %% \[(code|markdown)\][ \t]*\r?$"
_MD_FIRST = r"^(?:--|#) MAGIC %md(?:-sandbox)?[ \t]*\r?(?:\n|$)"
_DBTITLE = r"^(?:--|#) DBTITLE[^\n]*(?:\n|$)"


def strip_blank_lines(src: Column) -> Column:
    """Remove leading and trailing blank lines; an all-blank source becomes ''."""
    inner = F.regexp_replace(F.regexp_replace(src, _LEADING_BLANK, ""), _TRAILING_BLANK, "$1")
    return F.when(src.rlike(r"^\s*$"), F.lit("")).otherwise(inner)


def file_stem(path: Column) -> Column:
    """The path without its extension."""
    return F.regexp_replace(path, r"\.[^./]*$", "")


def decoded_text(content: Column, encoding: Column) -> Column:
    """Content as text; base64 content decoded (NULL when not valid base64 or UTF-8)."""
    decoded = F.try_validate_utf8(F.try_to_binary(content, F.lit("base64")).cast("string"))
    return F.when(F.lower(F.trim(encoding)) == "base64", decoded).otherwise(content)


def _json_cells(text: Column) -> Column:
    """Cells of notebook JSON; saved outputs of any size are skipped, not parsed."""
    cells = F.from_json(text, "cells array<struct<cell_type: string, source: variant>>")["cells"]
    return F.transform(cells, lambda c: F.struct(
        c["cell_type"].alias("cell_type"),
        F.coalesce(F.array_join(F.try_variant_get(c["source"], "$", "array<string>"), ""),
                   F.try_variant_get(c["source"], "$", "string")).alias("source")))


def _percent_cells(text: Column) -> Column:
    kinds = F.regexp_extract_all(text, F.lit(_PERCENT), F.lit(1))
    chunks = F.slice(F.split(text, _PERCENT), 2, F.lit(1 << 30))

    def cell(kind, chunk):
        src = F.when(kind == "markdown", F.regexp_replace(chunk, r"(?m)^# ", "")).otherwise(chunk)
        return F.struct(kind.alias("cell_type"), src.alias("source"))

    return F.zip_with(kinds, chunks, cell)


def _commented_cells(text: Column) -> Column:
    body = F.regexp_replace(text, r"^[^\n]*(?:\n|$)", "")
    chunks = F.split(body, _COMMAND)

    def cell(chunk):
        lead = F.regexp_replace(chunk, _LEADING_BLANK, "")
        titled = F.regexp_replace(F.regexp_replace(lead, _DBTITLE, ""), _LEADING_BLANK, "")
        is_md = titled.rlike(_MD_FIRST)
        md = F.regexp_replace(F.regexp_replace(titled, _MD_FIRST, ""), r"(?m)^(?:--|#) MAGIC ?", "")
        return F.struct(F.when(is_md, F.lit("markdown")).otherwise(F.lit("code")).alias("cell_type"),
                        F.when(is_md, md).otherwise(titled).alias("source"))

    return F.transform(chunks, cell)


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``cells`` (numbered, blank lines stripped) and ``problem`` (why a file has no
    cells: ``empty``, ``bad_base64`` or ``bad_json``) to each file row."""
    text = decoded_text(F.col("content"), F.col("encoding"))
    with_text = files.withColumn("_text", text)
    t = F.col("_text")
    is_empty = F.col("content").isNull() | F.col("content").rlike(r"^\s*$")
    is_json = t.rlike(r"^\s*\{")
    is_percent = t.startswith("# %% [")
    with_text = with_text.withColumn("_json", F.when(is_json, _json_cells(t)))
    raw = (F.when(is_json, F.col("_json"))
           .when(is_percent, _percent_cells(t))
           .otherwise(_commented_cells(t)))
    numbered = F.transform(raw, lambda c, i: F.struct(
        i.alias("cell_no"), c["cell_type"].alias("cell_type"), strip_blank_lines(c["source"]).alias("source")))
    problem = (F.when(is_empty, F.lit("empty"))
               .when(t.isNull(), F.lit("bad_base64"))
               .when(is_json & F.col("_json").isNull(), F.lit("bad_json")))
    return (with_text.withColumn("problem", problem)
            .withColumn("cells", F.when(F.col("problem").isNull(), numbered))
            .drop("_text", "_json"))


def submissions_with_cells(files: DataFrame, roster: DataFrame) -> DataFrame:
    """Files matched to the roster (``roster.path`` = file path minus extension), parsed.

    Columns: submission_id, candidate, section (trimmed, lower-cased), path, problem,
    cells.  Files without a roster row are left out.
    """
    members = roster.select("submission_id", "candidate",
                            F.lower(F.trim(F.col("section"))).alias("section"),
                            F.col("path").alias("stem"))
    keyed = files.withColumn("stem", file_stem(F.col("path")))
    matched = join_small(keyed, members, "stem", "inner")
    return parse_files(matched).select("submission_id", "candidate", "section", "path", "problem", "cells")


def explode_cells(subs: DataFrame) -> DataFrame:
    """One row per cell: submission_id, cell_no, cell_type, source."""
    return subs.where(F.col("cells").isNotNull()).select("submission_id", F.inline("cells"))


def quarantine(subs: DataFrame) -> DataFrame:
    """Files that gave no cells, with the reason."""
    return subs.where(F.col("problem").isNotNull()).select("submission_id", "path", F.col("problem").alias("reason"))


def contexts(subs: DataFrame, sep: str = "\n", keep_cells: bool = False) -> DataFrame:
    """Per submission with cells: code cells joined (``code_context``) and code plus
    markdown cells joined (``full_context``), in cell order, empty sources skipped;
    with ``keep_cells`` the cell array comes along."""
    kept = F.filter("cells", lambda c: c["source"] != "")
    code = F.filter(kept, lambda c: c["cell_type"] == "code")
    full = F.filter(kept, lambda c: c["cell_type"].isin("code", "markdown"))
    return (subs.where(F.col("cells").isNotNull() & (F.size("cells") > 0))
            .select("submission_id",
                    F.array_join(F.transform(code, lambda c: c["source"]), sep).alias("code_context"),
                    F.array_join(F.transform(full, lambda c: c["source"]), sep).alias("full_context"),
                    *(["cells"] if keep_cells else [])))


_HEADING = r"^[# ]*Question ([0-9]+)$"


def first_line(cell: Column) -> Column:
    return F.split(cell["source"], "\n")[0]


def question_of_cells(cells: Column) -> Column:
    """Each cell with ``question``: the number of the nearest 'Question k' markdown
    heading at or before it (NULL before the first heading)."""
    headings = F.filter(
        F.transform(cells, lambda c: F.struct(
            c["cell_no"].alias("cell_no"),
            F.when((c["cell_type"] == "markdown") & first_line(c).rlike(_HEADING),
                   F.regexp_extract(first_line(c), _HEADING, 1).try_cast("int")).alias("k"))),
        lambda h: h["k"].isNotNull())
    return F.transform(cells, lambda c: F.struct(
        c["cell_no"].alias("cell_no"), c["cell_type"].alias("cell_type"), c["source"].alias("source"),
        F.try_element_at(F.filter(headings, lambda h: h["cell_no"] <= c["cell_no"]), F.lit(-1))["k"].alias("question")))


def ablation_variants(subs: DataFrame) -> DataFrame:
    """For each submission and each question k it has, the cell array with the code
    cells of question k blanked: (submission_id, section, ablated_question, cells)."""
    tagged = subs.where(F.col("cells").isNotNull()).select(
        "submission_id", "section", question_of_cells(F.col("cells")).alias("cells"))
    ks = F.array_distinct(F.filter(F.transform("cells", lambda c: c["question"]), lambda k: k.isNotNull()))
    per_k = tagged.select("submission_id", "section", "cells", F.explode(ks).alias("ablated_question"))
    blanked = F.transform("cells", lambda c: F.struct(
        c["cell_no"].alias("cell_no"), c["cell_type"].alias("cell_type"),
        F.when((c["cell_type"] == "code") & (c["question"] == F.col("ablated_question")), F.lit(""))
         .otherwise(c["source"]).alias("source")))
    return per_k.select("submission_id", "section", "ablated_question", blanked.alias("cells"))


def ablations(subs: DataFrame) -> DataFrame:
    """One row per (submission, ablated question, cell): submission_id,
    ablated_question, cell_no, cell_type, source."""
    return ablation_variants(subs).select("submission_id", "ablated_question", F.inline("cells"))


def read_notebook_files(spark, path: str) -> DataFrame:
    """Notebook files under ``path`` (a folder or glob) as rows shaped like
    ``notebook_files``: whole file text, size and modification time from file metadata.
    A file whose text parses as base64 of notebook JSON is marked ``encoding = 'base64'``."""
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"))
    looks_b64 = F.col("content").rlike(r"^[A-Za-z0-9+/=\s]+$") & F.try_to_binary(
        F.regexp_replace("content", r"\s", ""), F.lit("base64")).isNotNull()
    return raw.select(F.regexp_replace("path", r"^file:", "").alias("path"), "content",
                      F.when(looks_b64 & ~F.col("content").startswith("{"), F.lit("base64")).alias("encoding"),
                      "size_bytes", "modified_at")
