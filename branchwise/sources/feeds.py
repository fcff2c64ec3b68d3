"""Incoming workbooks as cells: header normalization, validation, date parsing and conforming.

An incoming workbook is a ``feed_files`` row (its category, file type and import window) plus its
first-sheet cells in ``feed_cells``, one row per data cell. Cells are pivoted to one row per data
row with a single shuffle on ``(file_id, row_no)``; which column plays which role comes from the
normalized headers of each file, chosen on a per-file table that is far smaller than the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.catalogue import (
    CATEGORY_FILE_TYPES,
    CLOSURE_REPORT_TYPE,
    COMPLAINT_MANAGER_PLACEHOLDER,
    LAYOUT_COLUMNS,
    ROLES,
)
from branchwise.functions.dates import parse_feed_date
from branchwise.functions.text import normalize_header, normalize_task, ustrip
from branchwise.operators.complaints import pack_complaint

FILE_COLUMNS = ["file_id", "category", "file_type", "layout", "import_from", "import_to", "ok"]
CONFORMED_COLUMNS = ["file_id", "row_no", "raw_code", "raw_branch", "area_manager", "issues", "date",
                     "report_type", "shift"]


def normalize_feed_headers(cells: DataFrame) -> DataFrame:
    """One row per workbook column with its raw and normalized header."""
    cols = cells.groupBy("file_id", "col_no").agg(F.min("header").alias("raw_header"))
    return cols.withColumn("header", normalize_header(F.col("raw_header")))


def _lookup(pairs: dict[str, str]) -> Column:
    """A literal map from normalized text to its catalogue spelling."""
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


CATEGORY_KEYS = {cat.lower(): cat for cat in CATEGORY_FILE_TYPES}
FILE_TYPE_KEYS = {f"{cat}\u0001{ft.lower()}": ft for cat, types in CATEGORY_FILE_TYPES.items() for ft in types}
LAYOUT_KEYS = {
    "CCTV\u0001issues": "cctv", "CCTV\u0001submission time": "cctv",
    "complaints\u0001performance": "complaints", f"complaints\u0001{CLOSURE_REPORT_TYPE}": "closures",
    "missing\u0001performance": "missed_tasks",
}


def _layout(category: Column, file_type: Column) -> Column:
    key = F.concat(category, F.lit("\u0001"), F.coalesce(file_type, F.lit("")))
    return F.coalesce(F.try_element_at(_lookup(LAYOUT_KEYS), key), F.lit("standard"))


def _required_headers(layout: Column) -> Column:
    out = F.lit(None).cast("array<string>")
    for name, cols in LAYOUT_COLUMNS.items():
        out = F.when(layout == name, F.array(*[F.lit(h) for h in cols])).otherwise(out)
    return out


def validate_feed_files(files: DataFrame, cells: DataFrame, column_headers: DataFrame | None = None) -> DataFrame:
    """Validation result per incoming workbook: its catalogue category, file type and layout, or why it is refused.

    Checks in order: unknown category, invalid file type, reversed window, missing columns. Visits
    take no file type. ``column_headers`` (from ``normalize_feed_headers``) may be passed to reuse it.
    """
    cols = column_headers if column_headers is not None else normalize_feed_headers(cells)
    headers = cols.groupBy("file_id").agg(F.collect_set("header").alias("headers"))
    f = files.join(headers, "file_id", "left")
    f = f.withColumn("_cat", F.try_element_at(_lookup(CATEGORY_KEYS), F.lower(ustrip(F.col("category")))))
    ft_key = F.concat(F.col("_cat"), F.lit("\u0001"), F.lower(ustrip(F.col("file_type"))))
    ft = F.when(F.col("_cat") == "visits", F.lit(None).cast("string")).otherwise(
        F.try_element_at(_lookup(FILE_TYPE_KEYS), ft_key))
    f = f.withColumn("_ft", ft)
    type_ok = F.col("_cat").isNotNull() & ((F.col("_cat") == "visits") | F.col("_ft").isNotNull())
    f = f.withColumn("_layout", F.when(type_ok, _layout(F.col("_cat"), F.col("_ft"))))
    required = _required_headers(F.col("_layout"))
    present = F.coalesce(F.col("headers"), F.array().cast("array<string>"))
    missing = F.array_sort(F.filter(required, lambda h: ~F.array_contains(present, h)))
    f = f.withColumn("missing_columns", missing)
    reason = (F.when(F.col("_cat").isNull(), "unknown category")
              .when(~type_ok, "invalid file type")
              .when(F.col("import_from") > F.col("import_to"), "reversed window")
              .when(F.size("missing_columns") > 0, "missing columns"))
    return f.select(
        "file_id", F.col("_cat").alias("category"),
        F.when(type_ok, F.col("_ft")).alias("file_type"), F.col("_layout").alias("layout"),
        "missing_columns", reason.isNull().alias("ok"), reason.alias("reason"))


ROLE_MAP_KEYS = {f"{layout}\u0001{header}": role for layout, cols in LAYOUT_COLUMNS.items()
                 for header, role in cols.items()}


def feed_rows(files: DataFrame, cells: DataFrame, validated: DataFrame | None = None,
              column_headers: DataFrame | None = None) -> DataFrame:
    """One row per data row of workbooks with a known layout, with each role's cell as a column.

    Columns: the validation result of the file (``FILE_COLUMNS``), ``row_no``, one column per role, and the parsed
    ``date`` with ``bad`` when it cannot be read. Each cell finds its role from its own normalized
    header and its workbook's layout (a join with one row per workbook), and the cells are gathered
    per data row with a single shuffle on ``(file_id, row_no)``. When two columns share a header
    the first column wins.
    """
    v = validated if validated is not None else validate_feed_files(files, cells, column_headers)
    files_v = (v.join(files.select("file_id", "import_from", "import_to"), "file_id")
               .select(*FILE_COLUMNS).where(F.col("layout").isNotNull()))
    key = F.concat(F.col("layout"), F.lit("\u0001"), normalize_header(F.col("header")))
    role = F.try_element_at(_lookup(ROLE_MAP_KEYS), key)
    tagged = cells.join(files_v.select("file_id", "layout"), "file_id").withColumn("role", role)
    entry = F.when(F.col("role").isNotNull(), F.struct("role", "col_no", "value"))
    gathered = tagged.groupBy("file_id", "row_no").agg(F.array_sort(F.collect_list(entry)).alias("cells"))
    arr = F.col("cells")
    first_per_role = F.filter(arr, lambda x, i: (i == 0) | (F.get(arr, i - 1)["role"] != x["role"]))
    cell_map = F.map_from_entries(F.transform(first_per_role, lambda x: F.struct(x["role"], x["value"])))
    pivoted = gathered.select("file_id", "row_no", *[F.try_element_at(cell_map, F.lit(r)).alias(r) for r in ROLES])
    rows = pivoted.join(files_v, "file_id")
    date = parse_feed_date(F.col("date_text"))
    return rows.withColumn("date", date).withColumn("bad", F.col("date").isNull())


def parse_feed_dates(rows: DataFrame) -> DataFrame:
    """The date columns of pivoted workbook rows."""
    return rows.select("file_id", "row_no", "date_text", "date", "bad")


def in_window() -> Column:
    """Whether a row's parsed date lies in its workbook's import window."""
    return F.coalesce(F.col("date").between(F.col("import_from"), F.col("import_to")), F.lit(False))


def ingest_audit(validated: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per accepted-layout file: rows read, bad dates, rows in the window, date span, refusal."""
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("bad").alias("n_bad_date"),
        F.count_if(in_window()).alias("n_in_window"), F.min("date").alias("min_date"),
        F.max("date").alias("max_date"))
    ok = validated.where("ok").select("file_id")
    out = ok.join(per_file, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id", F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_bad_date", zero).alias("n_bad_date"),
        F.coalesce("n_in_window", zero).alias("n_in_window"), "min_date", "max_date",
        (F.coalesce("n_in_window", zero) == 0).alias("refused"))


def conform_rows(rows: DataFrame) -> DataFrame:
    """Common incident shape for in-window rows of valid workbooks, whatever their layout.

    ``raw_code`` and ``raw_branch`` are kept for branch resolution (the branch cell is stripped for
    missed-task workbooks, the only layout that strips it).
    """
    layout = F.col("layout")
    missed = layout == "missed_tasks"
    issues = (F.when(layout == "standard",
                     F.when(F.col("category") == "operation-training", normalize_task(F.col("issues")))
                     .otherwise(F.col("issues")))
              .when(layout == "cctv", F.col("violation"))
              .when(layout == "complaints", pack_complaint(F.col("complaint_type"), F.col("product"),
                                                           F.col("quality"), F.col("order_error")))
              .when(layout == "closures", F.col("status"))
              .when(missed, normalize_task(F.col("project"))))
    manager = (F.when(layout == "complaints", F.lit(COMPLAINT_MANAGER_PLACEHOLDER))
               .when(missed, ustrip(F.col("manager")))
               .otherwise(F.col("manager")))
    kept = rows.where(F.col("ok") & in_window())
    return kept.select(
        "file_id", "row_no", "category", "layout",
        F.col("code").alias("raw_code"),
        F.when(missed, ustrip(F.col("branch"))).otherwise(F.col("branch")).alias("raw_branch"),
        manager.alias("area_manager"), issues.alias("issues"), "date",
        F.col("file_type").alias("report_type"),
        F.when(layout == "cctv", F.col("shift")).alias("shift"))


def conform_layout(rows: DataFrame, layout: str) -> DataFrame:
    """Conformed rows of the workbooks of one layout."""
    return conform_rows(rows.where(F.col("layout") == layout)).select(*CONFORMED_COLUMNS)


def resolution_input(rows: DataFrame) -> DataFrame:
    """Raw code and branch cells of every row of known-layout workbooks, as resolution reads them."""
    return rows.select(
        "file_id", "row_no", F.col("code").alias("raw_code"),
        F.when(F.col("layout") == "missed_tasks", ustrip(F.col("branch"))).otherwise(F.col("branch")).alias("raw_branch"))


def find_duplicate_batches(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Incoming workbooks matching a stored batch on filename, uploader, category, file type and date.

    File types match NULL-safe; a NULL submission date matches nothing. It only warns.
    """
    u = uploads.select(F.col("id").alias("upload_id"), F.col("filename").alias("u_filename"),
                       F.col("uploader").alias("u_uploader"), F.col("category").alias("u_category"),
                       F.col("file_type").alias("u_file_type"), "submission_date")
    cond = ((files.filename == u.u_filename) & (files.uploader == u.u_uploader) & (files.category == u.u_category)
            & files.file_type.eqNullSafe(u.u_file_type) & (files.import_from == u.submission_date))
    return files.join(u, cond).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_matches"), F.min("upload_id").alias("first_upload_id"))


def repeated_feed_rows(cells: DataFrame) -> DataFrame:
    """Data rows that repeat an earlier row of the same workbook cell for cell.

    Each row becomes its sorted ``(col_no, value)`` list (NULL equals NULL in grouping). The first
    row of each (file, content) comes from an aggregation, which combines a hot group map-side,
    and is joined back; a hot key on that join is split by adaptive skew handling, so no group of
    identical rows is ever buffered in one task.
    """
    per_row = cells.groupBy("file_id", "row_no").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("col_no", "value")))).alias("content"))
    first = per_row.groupBy("file_id", "content").agg(F.min("row_no").alias("first_row_no"))
    return (per_row.join(first, ["file_id", "content"]).where(F.col("row_no") > F.col("first_row_no"))
            .select("file_id", "row_no", "first_row_no"))
