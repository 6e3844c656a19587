"""Parse and validate the dated CSV files uploaded by scrape runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    has_closed_quotes,
)

UPLOAD_COLUMNS = ["product_name", "price", "weight", "category"]
DATED_FILENAME_PATTERN = r"(?:^|/)([^/]+)_(?!0000)([0-9]{8})\.csv\z"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload into one row with the retailer and date from its filename, its `header` and its `records`.

    Valid records have `fields`; malformed records have a `fault` and their raw `text`. A large upload may be split
    across several rows, each with a copy of the header and its record offset in `records_before`.
    """

    def parse_line(text: Column) -> Column:
        return F.struct(
            text.alias("text"),
            F.when(has_closed_quotes(text), split_csv_fields(text)).alias("fields"),
        )

    validated_records_sql = """transform(slice(lines, 2, greatest(size(lines), 0)), line ->
        if(array_size(line.fields) = array_size(header),
           struct(line.fields, string(NULL) AS fault, string(NULL) AS text),
           struct(NULL AS fields, if(line.fields IS NULL, 'unclosed_quote', 'field_count') AS fault, line.text)))"""
    date_string = F.regexp_replace(
        F.regexp_extract("object_key", DATED_FILENAME_PATTERN, 2),
        "(....)(..)(..)",
        "$1-$2-$3",
    )
    return (
        uploads.withColumns(
            {
                "retailer": F.regexp_extract("object_key", DATED_FILENAME_PATTERN, 1),
                "scrape_date": date_string.try_cast("date"),
                "lines": F.transform(split_csv_records("csv_text"), parse_line),
            }
        )
        .selectExpr("*", "get(lines, 0).fields AS header")
        .selectExpr(
            "file_id",
            "object_key",
            "if(scrape_date IS NULL, NULL, retailer) AS retailer",
            "scrape_date",
            """CASE WHEN csv_text IS NULL THEN 'unreadable'
                    WHEN size(lines) = 0 THEN 'empty'
                    WHEN sort_array(header) IN (array('category', 'price', 'product_name'),
                                                array('category', 'price', 'product_name', 'weight')) THEN 'loaded'
                    ELSE 'bad_header' END AS status""",
            "header",
            f"{validated_records_sql} AS records",
            (
                "records_before"
                if "records_before" in uploads.columns
                else "0L AS records_before"
            ),
        )
    )


def with_key_status(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Override a file's `status` if its object key is invalid or a newer upload has the same key."""
    latest_uploads = uploads.groupBy("object_key").agg(
        F.expr("max(struct(uploaded_at, file_id)).file_id AS file_id")
    )
    status_sql = "CASE WHEN scrape_date IS NULL THEN 'bad_key' WHEN is_newest THEN status ELSE 'replaced' END"
    return (
        files.join(
            latest_uploads.selectExpr("file_id", "true AS is_newest"), "file_id", "left"
        )
        .withColumn("status", F.expr(status_sql))
        .drop("is_newest")
    )


def count_records(files: DataFrame) -> DataFrame:
    """Count the valid (`good`) and `total` records in each parsed file. Only the counts are shuffled."""
    return files.groupBy("file_id", "retailer", "scrape_date", "status").agg(
        *exprs(
            "sum(size(filter(records, record -> record.fault IS NULL))) AS good",
            "sum(size(records)) AS total",
        )
    )


def audit_uploads(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each parsed file's status and its counts of valid and malformed records."""
    return with_key_status(count_records(files), uploads).selectExpr(
        "file_id",
        "retailer",
        "scrape_date",
        "status",
        "bigint(if(status = 'loaded', good, 0)) AS good_records",
        "bigint(if(status = 'loaded', total - good, 0)) AS bad_records",
    )


def good_records(files: DataFrame) -> DataFrame:
    """Return valid records from loaded files, mapping fields by header name. Empty or missing fields become null."""
    column_exprs = (
        f"nullif(get(fields, int(array_position(header, '{name}')) - 1), '') AS {name}"
        for name in UPLOAD_COLUMNS
    )
    return (
        files.filter("status = 'loaded'")
        .selectExpr("file_id", "retailer", "scrape_date", "header", "inline(records)")
        .filter("fault IS NULL")
        .selectExpr("file_id", "retailer", "scrape_date", *column_exprs)
    )


def bad_records(files: DataFrame) -> DataFrame:
    """Return malformed records from loaded files, with their raw text and rejection reason."""
    return (
        files.filter("status = 'loaded'")
        .selectExpr(
            "file_id", "records_before", "posexplode(records) AS (position, record)"
        )
        .filter("record.fault IS NOT NULL")
        .selectExpr(
            "file_id",
            "records_before + position + 1 AS record_no",
            "record.fault AS reason",
            "record.text",
        )
    )


def build_ledger_entries(
    uploads: DataFrame, counts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute how many records each upload adds and retracts, given its `counts` and the existing `ledger`.

    An upload retracts the previous upload with the same object key, and `stands` is true unless it is superseded in
    turn. An out-of-order upload, older than one already in the ledger for its key, is marked 'replaced' and has no
    effect. `uploads` is broadcast, so it must be a bounded batch.
    """
    retailer_day_key = ["retailer", "scrape_date"]
    uploads = F.broadcast(uploads)
    ledger_by_key = ledger.join(uploads, "object_key", "semi").groupBy("object_key")
    daily_totals = ledger.groupBy(retailer_day_key).agg(
        F.expr("sum(added - withdrawn) AS day_so_far")
    )
    key_window = "PARTITION BY object_key, is_overtaken ORDER BY uploaded_at, file_id"
    previous_upload_sql = (
        f"lag(struct(uploaded_at, file_id, added)) OVER ({key_window})"
    )
    running_total_sql = "sum(added - withdrawn) OVER (PARTITION BY retailer, scrape_date ORDER BY uploaded_at, file_id)"
    status_sql = "CASE WHEN scrape_date IS NULL THEN 'bad_key' WHEN is_overtaken THEN 'replaced' ELSE status END"
    return (
        counts.join(uploads, "file_id")
        .join(
            ledger_by_key.agg(
                F.expr("max(struct(uploaded_at, file_id, added)) AS stored")
            ),
            "object_key",
            "left",
        )
        .join(daily_totals, retailer_day_key, "left")
        .selectExpr(
            "*",
            "(struct(uploaded_at, file_id, 0L AS added) < stored) IS TRUE AS is_overtaken",
        )
        .withColumn("status", F.expr(status_sql))
        .selectExpr("*", "if(status = 'loaded', good, 0) AS added")
        .selectExpr(
            "*",
            f"if(is_overtaken, NULL, nvl({previous_upload_sql}, stored)) AS previous",
            f"NOT is_overtaken AND lead(file_id) OVER ({key_window}) IS NULL AS stands",
        )
        .selectExpr(
            "*",
            "previous.file_id AS replaces_id",
            "nvl(previous.added, 0) AS withdrawn",
        )
        .selectExpr(
            "*",
            "withdrawn > 0 AND replaces_id <=> stored.file_id AS withdraws_stored",
            f"if(scrape_date IS NULL, NULL, nvl(day_so_far, 0) + {running_total_sql}) AS day_records",
        )
    )
