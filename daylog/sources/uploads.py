"""Importing uploaded CSV log files into note rows, with a quarantine.

Each upload is one row holding a whole CSV file as bytes. Parsing stays in
the JVM: the bytes are checked for valid UTF-8, split into RFC 4180 records
and fields by possessive regular expressions (quoted fields may hold commas,
doubled quotes and line breaks), and exploded with their position, so files
are parsed in parallel and no Python runs per line.

Rules:

* a file is rejected whole (record_no 0) when it is not valid UTF-8
  ('not_utf8', checked first) or its header lacks ``date`` or ``note``
  ('bad_header'); a leading byte order mark is dropped;
* records end in LF or CRLF, the final line end is optional, and blank
  lines are skipped; the first record is the header, whose names are
  trimmed and lower-cased, and columns are taken by name;
* data records are numbered from 1 in file order, rejected ones included;
  a record is rejected when its field count differs from the header's
  ('field_count', checked first) or its trimmed date is not a valid
  zero-padded YYYY-MM-DD ('bad_date');
* ``note`` is the unquoted field unchanged, ``label`` the trimmed
  ``wellbeing`` field (NULL if absent or empty) and ``wellbeing`` the label
  as a number when it parses as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylog.functions.text import WHITESPACE_CLASS

# One record: plain characters, and quoted sections at the start of a field (a
# quote that never closes runs to the end of the file; one elsewhere is plain
# text); ends at LF or at the end.
RECORD_REGEX = r'((?:(?<![^,\n\ufeff])"[^"]*+(?:""[^"]*+)*+(?:"|\z)|[^"\n]++|")*+)(?:\n|\z)'
# One field after its separating comma (a comma is put before the first
# field, so no match is ever empty): an optional quoted section, then any
# text up to the next comma.
FIELD_REGEX = r',((?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?[^,]*+)'
# The inside of a leading quoted section, and the text after it.
QUOTED_INNER = r'^"([^"]*+(?:""[^"]*+)*+)'
QUOTED_TAIL = r'^"[^"]*+(?:""[^"]*+)*+"?([\s\S]*)$'
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

IMPORT_COLUMNS = ("upload_id", "record_no", "user_id", "entry_date", "note", "label", "wellbeing")
REJECT_COLUMNS = ("upload_id", "record_no", "user_id", "reason", "raw")


def number_in(text: Column) -> Column:
    """The decimal number that a text consists of, blanks around it aside; NULL for any other text."""
    trimmed = _strip(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed).try_cast("double")


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, F.lit(f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"), F.lit(""))


def _unquote(field: Column) -> Column:
    """A field's value: a leading quoted section loses its quotes and its
    doubled quotes become single; text after the closing quote is kept."""
    inner = F.replace(F.regexp_extract(field, QUOTED_INNER, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, QUOTED_TAIL, 1)
    return F.when(field.startswith('"'), F.concat(inner, tail)).otherwise(field)


def _fields(record: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_REGEX), F.lit(1))
    return F.transform(fields, _unquote)


def parsed_files(uploads: DataFrame) -> DataFrame:
    """One row per upload: file_reason (NULL when readable), header names
    and the non-blank data records, all computed within the row."""
    body = F.col("body").cast("string")
    text = F.regexp_replace(body, F.lit("^\ufeff"), F.lit(""))
    records = F.transform(
        F.regexp_extract_all(text, F.lit(RECORD_REGEX), F.lit(1)),
        lambda r: F.regexp_replace(r, F.lit("\r$"), F.lit("")),
    )
    nonblank = F.filter(records, lambda r: ~F.regexp_like(r, F.lit(f"^[{WHITESPACE_CLASS}]*$")))
    files = uploads.select(
        "upload_id",
        "user_id",
        F.is_valid_utf8(body).alias("utf8"),
        F.when(F.is_valid_utf8(body), nonblank).alias("records"),
    )
    header = F.transform(_fields(F.try_element_at("records", F.lit(1))), lambda h: F.lower(_strip(h)))
    with_header = files.select("*", header.alias("header")).select(
        "*",
        F.coalesce(F.array_position("header", "date"), F.lit(0)).cast("int").alias("i_date"),
        F.coalesce(F.array_position("header", "note"), F.lit(0)).cast("int").alias("i_note"),
        F.coalesce(F.array_position("header", "wellbeing"), F.lit(0)).cast("int").alias("i_wellbeing"),
    )
    reason = (
        F.when(~F.col("utf8"), F.lit("not_utf8"))
        .when((F.col("i_date") == 0) | (F.col("i_note") == 0), F.lit("bad_header"))
    )
    return with_header.select("*", reason.alias("file_reason"))


def parsed_records(files: DataFrame) -> DataFrame:
    """Data records of readable files, numbered from 1, with their verdict."""
    ok = files.where(F.col("file_reason").isNull())
    data = F.slice("records", F.lit(2), F.greatest(F.size("records") - 1, F.lit(0)))
    recs = ok.select(
        "upload_id",
        "user_id",
        "header",
        "i_date",
        "i_note",
        "i_wellbeing",
        F.posexplode(data).alias("pos", "raw"),
    ).select("*", (F.col("pos") + 1).cast("int").alias("record_no"), _fields(F.col("raw")).alias("fields"))
    date_text = _strip(F.element_at("fields", F.col("i_date")))
    date = F.when(F.regexp_like(date_text, F.lit(ISO_DATE)), F.try_to_date(date_text, "yyyy-MM-dd"))
    well = F.when(F.col("i_wellbeing") > 0, _strip(F.element_at("fields", F.col("i_wellbeing"))))
    reason = (
        F.when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(date.isNull(), F.lit("bad_date"))
    )
    return recs.select(
        "upload_id",
        "record_no",
        "user_id",
        "raw",
        reason.alias("reason"),
        F.when(reason.isNull(), date).alias("entry_date"),
        F.when(reason.isNull(), F.element_at("fields", F.col("i_note"))).alias("note"),
        F.when(reason.isNull(), F.nullif(well, F.lit(""))).alias("label"),
    )


def import_csv_uploads(uploads: DataFrame) -> DataFrame:
    """Accepted records of readable uploads as note rows."""
    recs = parsed_records(parsed_files(uploads)).where(F.col("reason").isNull())
    return recs.select(
        "upload_id",
        "record_no",
        "user_id",
        "entry_date",
        "note",
        "label",
        number_in(F.col("label")).alias("wellbeing"),
    )


def upload_rejects(uploads: DataFrame) -> DataFrame:
    """The quarantine: rejected files (record_no 0, raw NULL) and rejected
    records of readable files, each with its reason."""
    files = parsed_files(uploads)
    bad_files = files.where(F.col("file_reason").isNotNull()).select(
        "upload_id",
        F.lit(0).alias("record_no"),
        "user_id",
        F.col("file_reason").alias("reason"),
        F.lit(None).cast("string").alias("raw"),
    )
    bad_records = parsed_records(files).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return bad_files.unionByName(bad_records)
