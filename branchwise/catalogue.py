"""Fixed vocabulary of the incident feeds: categories, file types, layouts, headers and statuses.

These values are part of the format of the incoming workbooks and of the stored rows, so they
are spelled exactly as the workbooks and the stored table spell them.
"""

from __future__ import annotations

# Feed categories as stored, each with the file types it accepts. Visits take no file type.
CATEGORY_FILE_TYPES: dict[str, list[str]] = {
    "operation-training": [
        "opening", "closing", "handover", "store arranging", "tempreature of heaters", "defrost", "clean AC",
    ],
    "CCTV": ["issues", "submission time"],
    "complaints": ["performance", "اغلاق الشكاوي"],
    "missing": ["performance"],
    "visits": [],
    "meal training": ["performance", "missing types"],
}

# Report type of complaint-closure batches.
CLOSURE_REPORT_TYPE = "اغلاق الشكاوي"

# Closure statuses in report order, with the column name each gets in summaries.
CLOSURE_STATUSES: list[tuple[str, str]] = [
    ("incorrect", "غير صحيح"),
    ("incomplete", "غير مكتمل"),
    ("no_admin_action", "لايوجد اجراء اداري"),
    ("no_admin_or_operational_action", "لايوجد اجراء اداري, لايوجد اجراء تشغيلي"),
    ("no_operational_action", "لايوجد اجراء تشغيلي"),
    ("completed", "مكتمل"),
]
COMPLETED_STATUS = "مكتمل"

# Complaint vocabulary: the quality and order-error types, and the product value meaning "not about a product".
QUALITY_TYPE = "جوده"
ORDER_ERROR_TYPE = "خطاء فى الطلب"
NOT_PRODUCT_RELATED = "لا علاقة لها بالمنتج"
# What rows without an area manager say instead of a name.
NO_MANAGER = "N/A"
COMPLAINT_MANAGER_PLACEHOLDER = "N/A - Complaints Performance"
NO_COMPLAINT_DETAILS = "No specific complaint details"

# Keys of the packed complaint text, in packing order.
COMPLAINT_KEYS: list[tuple[str, str]] = [
    ("types", "Type"),
    ("product", "Product"),
    ("quality_details", "Quality Detail"),
    ("order_errors", "Order Error"),
]

# Normalized workbook headers of each layout, by the role the column plays.
HEADER_CODE = "code"
HEADER_BRANCH = "branch"
HEADER_MANAGER = "area manager"
HEADER_ISSUES = "issues"
HEADER_DATE = "date"
HEADER_DATE_SUBMITTED = "date submitted"
HEADER_VIOLATION = "choose the violation - اختر المخالفه"
HEADER_SHIFT = "choose the shift - اختر الشفت"
HEADER_COMPLAINT_TYPE = "نوع الشكوى"
HEADER_PRODUCT = "الشكوى على اي منتج؟"
HEADER_QUALITY = "فى حاله كانت الشكوى جوده برجاء تحديد نوع الشكوى"
HEADER_ORDER_ERROR = "فى حاله خطاء فى الطلب برجاء تحديد نوع الشكوى"
HEADER_CLOSURE_MANAGER = "مدير المنطقة المسؤول"
HEADER_CLOSURE_STATUS = "مدى الاجراء المتخذ"
HEADER_PROJECT = "project"

# Required headers of each layout, mapped to the role name used after the cells are pivoted to rows.
LAYOUT_COLUMNS: dict[str, dict[str, str]] = {
    "standard": {
        HEADER_CODE: "code", HEADER_ISSUES: "issues", HEADER_BRANCH: "branch",
        HEADER_MANAGER: "manager", HEADER_DATE: "date_text",
    },
    "cctv": {
        HEADER_CODE: "code", HEADER_VIOLATION: "violation", HEADER_SHIFT: "shift",
        HEADER_DATE_SUBMITTED: "date_text", HEADER_BRANCH: "branch", HEADER_MANAGER: "manager",
    },
    "complaints": {
        HEADER_BRANCH: "branch", HEADER_CODE: "code", HEADER_COMPLAINT_TYPE: "complaint_type",
        HEADER_PRODUCT: "product", HEADER_QUALITY: "quality", HEADER_ORDER_ERROR: "order_error",
        HEADER_DATE: "date_text",
    },
    "closures": {
        HEADER_CODE: "code", HEADER_BRANCH: "branch", HEADER_CLOSURE_MANAGER: "manager",
        HEADER_CLOSURE_STATUS: "status", HEADER_DATE_SUBMITTED: "date_text",
    },
    "missed_tasks": {
        HEADER_PROJECT: "project", HEADER_CODE: "code", HEADER_BRANCH: "branch",
        HEADER_MANAGER: "manager", HEADER_DATE: "date_text",
    },
}

# Every role a pivoted workbook row can carry.
ROLES: list[str] = sorted({role for cols in LAYOUT_COLUMNS.values() for role in cols.values()})

# Date forms accepted in workbook date cells, tried in this order.
FEED_DATE_FORMATS: list[str] = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "M/d/yyyy"]

# Text forms that mean "no value" in grouping labels (compared stripped and lower-cased).
NULL_LIKE_WORDS: list[str] = ["nan", "none", "<na>"]

# Length of the trailing score window for each frequency, in days.
SCORE_WINDOW_DAYS: dict[str, int] = {"Daily": 1, "Weekly": 7, "Monthly": 30, "Yearly": 365}
SCORE_CATEGORIES: list[str] = ["operation-training", "CCTV", "complaints", "missing", "visits"]

# Compliance colour bands on the unrounded done rate: (lower bound, band), the first that holds wins.
COMPLIANCE_BANDS: list[tuple[float, str]] = [
    (99.0, "at_least_99"), (98.0, "at_least_98"), (96.0, "at_least_96"), (93.0, "at_least_93"),
    (90.0, "at_least_90"), (85.0, "at_least_85"),
]
