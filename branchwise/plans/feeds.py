"""Incoming-workbook jobs: validate, parse, conform and resolve the cells of ``feed_cells``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.catalogue import CATEGORY_FILE_TYPES, LAYOUT_COLUMNS
from branchwise.operators import branches as br
from branchwise.plans.sql_common import norm, norm_task, strip
from branchwise.sources import feeds
from branchwise.sources.tables import Tables

INGEST_COLUMNS = ["file_id", "row_no", "category", "report_type", "code", "branch", "match_tier", "area_manager",
                  "issues", "date", "shift"]


class FeedBatch:
    """The incoming workbooks of one table folder (or of one stream micro-batch), prepared once."""

    def __init__(self, files: DataFrame, cells: DataFrame, branch_list: DataFrame):
        self.files = files
        self.cells = cells
        self.branch_list = branch_list
        self.column_headers = feeds.normalize_feed_headers(cells)
        self.validated = feeds.validate_feed_files(files, cells, self.column_headers)
        self.rows = feeds.feed_rows(files, cells, self.validated, self.column_headers)

    def persist(self) -> FeedBatch:
        """Keep the validation results and pivoted rows (memory, spilling to disk) while several outputs read them."""
        self.column_headers = self.column_headers.persist(StorageLevel.MEMORY_AND_DISK)
        self.validated = feeds.validate_feed_files(self.files, self.cells, self.column_headers).persist(
            StorageLevel.MEMORY_AND_DISK)
        self.rows = feeds.feed_rows(self.files, self.cells, self.validated, self.column_headers).persist(
            StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.rows.unpersist()
        self.validated.unpersist()
        self.column_headers.unpersist()

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> FeedBatch:
        t = Tables(spark, root)
        return cls(t.feed_files, t.feed_cells, t.branch_list)

    def conformed(self) -> DataFrame:
        return feeds.conform_rows(self.rows)

    def resolved_rows(self) -> DataFrame:
        """Every row of known-layout workbooks with its branch resolution."""
        return br.resolve_branches(feeds.resolution_input(self.rows), self.branch_list)

    def ingest_rows(self) -> DataFrame:
        """Stored-shape rows of accepted workbooks: valid, dated inside the window, branch resolved.

        A valid workbook with no row in its window contributes no rows, which is exactly its refusal.
        """
        resolved = br.resolve_branches(self.conformed(), self.branch_list)
        return resolved.select(*INGEST_COLUMNS, "raw_code", "raw_branch")

    def audit(self) -> DataFrame:
        return feeds.ingest_audit(self.validated, self.files, self.rows)


def normalize_feed_headers(spark: SparkSession, root: str) -> DataFrame:
    """Raw and normalized header of every workbook column."""
    return feeds.normalize_feed_headers(Tables(spark, root).feed_cells).select("file_id", "col_no", "raw_header", "header")


def validate_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Whether each incoming workbook can be imported, and why not."""
    t = Tables(spark, root)
    return feeds.validate_feed_files(t.feed_files, t.feed_cells)


def parse_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed date of every data row of known-layout workbooks."""
    return feeds.parse_feed_dates(FeedBatch.from_tables(spark, root).rows)


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per valid workbook: rows read, bad dates, rows in the window, date span, refusal."""
    return FeedBatch.from_tables(spark, root).audit()


def _conform(spark: SparkSession, root: str, layout: str) -> DataFrame:
    batch = FeedBatch.from_tables(spark, root)
    # Only the cells of this layout's workbooks are gathered to rows.
    own = batch.validated.where(F.col("layout") == layout)
    return feeds.conform_layout(feeds.feed_rows(batch.files, batch.cells, own, batch.column_headers), layout)


def conform_standard_feed(spark: SparkSession, root: str) -> DataFrame:
    """Training, meal-training and visit rows in the common incident shape."""
    return _conform(spark, root, "standard")


def conform_cctv_feed(spark: SparkSession, root: str) -> DataFrame:
    """Camera-review rows in the common incident shape, with the shift."""
    return _conform(spark, root, "cctv")


def conform_complaint_feed(spark: SparkSession, root: str) -> DataFrame:
    """Complaint rows with the complaint fields packed into the text."""
    return _conform(spark, root, "complaints")


def conform_closure_feed(spark: SparkSession, root: str) -> DataFrame:
    """Complaint-closure rows whose text is the closure status."""
    return _conform(spark, root, "closures")


def conform_missed_task_feed(spark: SparkSession, root: str) -> DataFrame:
    """Missed-task rows whose text is the task key."""
    return _conform(spark, root, "missed_tasks")


def find_duplicate_batches(spark: SparkSession, root: str) -> DataFrame:
    """Incoming workbooks that look like a batch already stored."""
    t = Tables(spark, root)
    return feeds.find_duplicate_batches(t.feed_files, t.uploads)


def repeated_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data rows repeating an earlier row of the same workbook."""
    return feeds.repeated_feed_rows(Tables(spark, root).feed_cells)


def branch_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """The branch lookup used by resolution."""
    return br.branch_lookup_keys(Tables(spark, root).branch_list)


def resolve_feed_branches(spark: SparkSession, root: str) -> DataFrame:
    """Standard branch and matching rule of every workbook row."""
    return FeedBatch.from_tables(spark, root).resolved_rows().select(
        "file_id", "row_no", "raw_code", "raw_branch", "code", "branch", "match_tier")


def unmapped_feed_branches(spark: SparkSession, root: str) -> DataFrame:
    """Raw branch spellings of imported rows that no rule could map."""
    return br.unmapped_branches(FeedBatch.from_tables(spark, root).ingest_rows())


def ingest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows an ingest of the table folder's incoming workbooks stores, without writing them."""
    return FeedBatch.from_tables(spark, root).ingest_rows().select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _header(x: str) -> str:
    return f"replace(replace(lower({strip(x)}), chr(10), ' '), chr(13), '')"


_CATEGORY = "CASE " + " ".join(f"WHEN {norm('f.category')} = '{c.lower()}' THEN '{c}'" for c in CATEGORY_FILE_TYPES) + " END"
_FILE_TYPE = "CASE " + " ".join(
    f"WHEN cat = '{c}' AND {norm('f.file_type')} = '{ft.lower()}' THEN '{ft}'"
    for c, types in CATEGORY_FILE_TYPES.items() for ft in types) + " END"
_REQUIRED = "CASE " + " ".join(
    f"WHEN layout = '{name}' THEN [{', '.join(repr(h) for h in cols)}]" for name, cols in LAYOUT_COLUMNS.items()) + " END"

NORMALIZE_FEED_HEADERS_SQL = f"""
SELECT file_id, col_no, min(header) AS raw_header, {_header('min(header)')} AS header FROM feed_cells GROUP BY ALL"""

VALIDATE_FEED_FILES_SQL = f"""
WITH h AS (SELECT file_id, list(DISTINCT {_header('header')}) AS headers FROM feed_cells GROUP BY file_id),
a AS (SELECT f.*, h.headers, {_CATEGORY} AS cat FROM feed_files f LEFT JOIN h USING (file_id)),
b AS (SELECT a.*, CASE WHEN cat = 'visits' THEN NULL ELSE {_FILE_TYPE.replace('f.file_type', 'a.file_type')} END AS ft,
             cat IS NOT NULL AND (cat = 'visits' OR {_FILE_TYPE.replace('f.file_type', 'a.file_type')} IS NOT NULL) AS type_ok
      FROM a),
c AS (SELECT b.*, CASE WHEN type_ok THEN CASE WHEN cat = 'CCTV' THEN 'cctv'
        WHEN cat = 'complaints' AND ft = 'performance' THEN 'complaints' WHEN cat = 'complaints' THEN 'closures'
        WHEN cat = 'missing' THEN 'missed_tasks' ELSE 'standard' END END AS layout FROM b),
d AS (SELECT c.*, list_sort(list_filter({_REQUIRED}, lambda x: NOT list_contains(coalesce(headers, []), x))) AS missing_columns
      FROM c),
e AS (SELECT d.*, CASE WHEN cat IS NULL THEN 'unknown category' WHEN NOT type_ok THEN 'invalid file type'
        WHEN import_from > import_to THEN 'reversed window' WHEN len(missing_columns) > 0 THEN 'missing columns'
        END AS reason FROM d)
SELECT file_id, cat AS category, CASE WHEN type_ok THEN ft END AS file_type, layout, missing_columns,
       reason IS NULL AS ok, reason FROM e"""

_ROLE_VALUES = ", ".join(f"('{layout}', '{header}', '{role}')" for layout, cols in LAYOUT_COLUMNS.items()
                         for header, role in cols.items())
_DATE_FORMS = [
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
]
_PARSE = "CAST(CASE " + " ".join(
    f"WHEN regexp_full_match({strip('date_text')}, '{rx}') THEN try_strptime({strip('date_text')}, '{fmt}')"
    for rx, fmt in _DATE_FORMS) + " END AS DATE)"

FEED_ROWS_SQL = f"""
WITH v AS ({VALIDATE_FEED_FILES_SQL}),
fv AS (SELECT v.*, f.import_from, f.import_to FROM v JOIN feed_files f USING (file_id) WHERE layout IS NOT NULL),
roles AS (SELECT * FROM (VALUES {_ROLE_VALUES}) t(layout, header, role)),
hc AS (SELECT c.file_id, c.col_no, min({_header('c.header')}) AS header FROM feed_cells c GROUP BY ALL),
cr AS (SELECT hc.file_id, r.role, min(hc.col_no) AS col_no FROM hc JOIN fv USING (file_id)
       JOIN roles r ON r.layout = fv.layout AND r.header = hc.header GROUP BY ALL),
cells AS (SELECT DISTINCT c.file_id, c.row_no, c.col_no, c.value FROM feed_cells c WHERE c.file_id IN (SELECT file_id FROM fv)),
rowsx AS (SELECT cells.file_id, cells.row_no,
            {", ".join(f"max(CASE WHEN cr.role = '{r}' THEN cells.value END) AS {r}" for r in sorted({ro for cols in LAYOUT_COLUMNS.values() for ro in cols.values()}))}
          FROM cells LEFT JOIN cr ON cr.file_id = cells.file_id AND cr.col_no = cells.col_no GROUP BY ALL)
SELECT rowsx.*, fv.category, fv.file_type, fv.layout, fv.import_from, fv.import_to, fv.ok, {_PARSE} AS date
FROM rowsx JOIN fv USING (file_id)"""

PARSE_FEED_DATES_SQL = f"SELECT file_id, row_no, date_text, date, date IS NULL AS bad FROM ({FEED_ROWS_SQL})"

INGEST_AUDIT_SQL = f"""
WITH r AS ({FEED_ROWS_SQL}), v AS (SELECT file_id FROM ({VALIDATE_FEED_FILES_SQL}) WHERE ok),
a AS (SELECT file_id, count(*) AS n_rows, count(*) FILTER (WHERE date IS NULL) AS n_bad_date,
             count(*) FILTER (WHERE date BETWEEN import_from AND import_to) AS n_in_window,
             min(date) AS min_date, max(date) AS max_date FROM r GROUP BY file_id)
SELECT v.file_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_bad_date, 0) AS n_bad_date,
       coalesce(n_in_window, 0) AS n_in_window, min_date, max_date, coalesce(n_in_window, 0) = 0 AS refused
FROM v LEFT JOIN a USING (file_id)"""

_PACK_PARTS = [("complaint_type", "Type"), ("product", "Product"), ("quality", "Quality Detail"),
               ("order_error", "Order Error")]
_PACK = ("CASE WHEN " + " AND ".join(f"{c} IS NULL" for c, _ in _PACK_PARTS) + " THEN 'No specific complaint details' "
         "ELSE concat_ws('; ', " + ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '{k}: ' || {strip(c)} END"
                                            for c, k in _PACK_PARTS) + ") END")

CONFORMED_SQL = f"""
SELECT file_id, row_no, code AS raw_code,
       CASE WHEN layout = 'missed_tasks' THEN {strip('branch')} ELSE branch END AS raw_branch,
       CASE WHEN layout = 'complaints' THEN 'N/A - Complaints Performance'
            WHEN layout = 'missed_tasks' THEN {strip('manager')} ELSE manager END AS area_manager,
       CASE WHEN layout = 'standard' AND category = 'operation-training' THEN {norm_task('issues')}
            WHEN layout = 'standard' THEN issues WHEN layout = 'cctv' THEN violation
            WHEN layout = 'complaints' THEN {_PACK} WHEN layout = 'closures' THEN status
            ELSE {norm_task('project')} END AS issues,
       date, file_type AS report_type, CASE WHEN layout = 'cctv' THEN shift END AS shift, layout, category
FROM ({FEED_ROWS_SQL}) WHERE ok AND date BETWEEN import_from AND import_to"""

_CONFORMED_COLUMNS = "file_id, row_no, raw_code, raw_branch, area_manager, issues, date, report_type, shift"
CONFORM_STANDARD_FEED_SQL = f"SELECT {_CONFORMED_COLUMNS} FROM ({CONFORMED_SQL}) WHERE layout = 'standard'"
CONFORM_CCTV_FEED_SQL = f"SELECT {_CONFORMED_COLUMNS} FROM ({CONFORMED_SQL}) WHERE layout = 'cctv'"
CONFORM_COMPLAINT_FEED_SQL = f"SELECT {_CONFORMED_COLUMNS} FROM ({CONFORMED_SQL}) WHERE layout = 'complaints'"
CONFORM_CLOSURE_FEED_SQL = f"SELECT {_CONFORMED_COLUMNS} FROM ({CONFORMED_SQL}) WHERE layout = 'closures'"
CONFORM_MISSED_TASK_FEED_SQL = f"SELECT {_CONFORMED_COLUMNS} FROM ({CONFORMED_SQL}) WHERE layout = 'missed_tasks'"

BRANCH_LOOKUP_KEYS_SQL = f"""
WITH k AS (SELECT upper({strip('code')}) AS key, name, true AS from_code, code AS rc FROM branch_list
           UNION ALL SELECT upper(name), name, false, code FROM branch_list),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY from_code DESC, rc) AS rk FROM k)
SELECT key, name, from_code FROM r WHERE rk = 1"""

_TOKEN = r"(?:^|[^\pL\pN_])([A-Z0-9]{2,5})(?:$|[^\pL\pN_])"


def _resolve_sql(rows_sql: str) -> str:
    return f"""
WITH k AS ({BRANCH_LOOKUP_KEYS_SQL}),
nm AS (SELECT upper(name) AS nu, arg_min(name, code) AS name, min(code) AS first_code FROM branch_list GROUP BY 1),
r AS (SELECT *, upper({strip("coalesce(raw_code, '')")}) AS c, upper({strip("coalesce(raw_branch, '')")}) AS n
      FROM ({rows_sql})),
t AS (SELECT *, coalesce(regexp_extract(n, '{_TOKEN}', 1), '') AS tok FROM r),
j AS (SELECT t.*, k1.name AS n1, k2.name AS n2, nm.name AS n3, nm.first_code AS c3, k4.name AS n4 FROM t
      LEFT JOIN k k1 ON t.c <> '' AND k1.key = t.c LEFT JOIN k k2 ON t.tok <> '' AND k2.key = t.tok
      LEFT JOIN nm ON t.n <> '' AND nm.nu = t.n LEFT JOIN k k4 ON t.n <> '' AND k4.key = t.n)
SELECT *, CASE WHEN n1 IS NOT NULL THEN c WHEN n2 IS NOT NULL THEN tok WHEN n3 IS NOT NULL THEN c3
               WHEN n4 IS NOT NULL THEN n WHEN c <> '' THEN c ELSE tok END AS code,
          CASE WHEN n1 IS NOT NULL THEN n1 WHEN n2 IS NOT NULL THEN n2 WHEN n3 IS NOT NULL THEN n3
               WHEN n4 IS NOT NULL THEN n4 ELSE raw_branch END AS branch,
          CAST(CASE WHEN n1 IS NOT NULL THEN 1 WHEN n2 IS NOT NULL THEN 2 WHEN n3 IS NOT NULL THEN 3
               WHEN n4 IS NOT NULL THEN 4 END AS INTEGER) AS match_tier
FROM j"""


RESOLVE_FEED_BRANCHES_SQL = f"""
SELECT file_id, row_no, raw_code, raw_branch, code, branch, match_tier FROM ({_resolve_sql(
    f"SELECT file_id, row_no, code AS raw_code, CASE WHEN layout = 'missed_tasks' THEN {strip('branch')} "
    f"ELSE branch END AS raw_branch FROM ({FEED_ROWS_SQL})")})"""

INGEST_ROWS_SQL = f"""
SELECT file_id, row_no, category, report_type, code, branch, match_tier, area_manager, issues, date, shift
FROM ({_resolve_sql(CONFORMED_SQL)})"""

UNMAPPED_FEED_BRANCHES_SQL = f"""
SELECT raw_branch, CASE WHEN c <> '' THEN c WHEN tok <> '' THEN tok ELSE 'N/A' END AS attempted_code, count(*) AS n_rows
FROM ({_resolve_sql(CONFORMED_SQL)}) WHERE match_tier IS NULL GROUP BY ALL"""

FIND_DUPLICATE_BATCHES_SQL = """
SELECT f.file_id, count(*) AS n_matches, min(u.id) AS first_upload_id FROM feed_files f JOIN uploads u
  ON f.filename = u.filename AND f.uploader = u.uploader AND f.category = u.category
 AND f.file_type IS NOT DISTINCT FROM u.file_type AND u.submission_date = f.import_from
GROUP BY f.file_id"""

REPEATED_FEED_ROWS_SQL = """
WITH r AS (SELECT file_id, row_no, list_sort(list(DISTINCT {'c': col_no, 'v': value})) AS content
           FROM feed_cells GROUP BY ALL),
f AS (SELECT *, min(row_no) OVER (PARTITION BY file_id, content) AS first_row_no FROM r)
SELECT file_id, row_no, first_row_no FROM f WHERE row_no > first_row_no"""
