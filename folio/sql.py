"""DuckDB reference SQL for the jobs whose result SQL can state.

Each statement runs over the stored tables registered as views under their
names and must return the same rows as the folio job of the same name.
"""

from __future__ import annotations

from folio.operators import catalog, generate, integrity, lending, resolve, reviews, statistics
from folio.sources import tables


def oracle_queries() -> dict[str, str]:
    return {
        "list_books": catalog.LIST_BOOKS_SQL,
        "search_books": catalog.SEARCH_BOOKS_HARBOR_SQL,
        "catalogue_search_requests": catalog.CATALOGUE_SEARCH_REQUESTS_SQL,
        "scan_table": tables.SCAN_LOANS_SQL,
        "table_census": tables.TABLE_CENSUS_SQL,
        "read_review_documents": tables.READ_REVIEW_DOCUMENTS_SQL,
        "first_unpaid_fine": lending.FIRST_UNPAID_FINE_SQL,
        "first_active_loan": lending.FIRST_ACTIVE_LOAN_SQL,
        "pay_fines": lending.PAY_FINES_ISSUED_BEFORE_2025_SQL,
        "return_loans": lending.RETURN_LOANS_FROM_DESK_SQL,
        "correct_fines": lending.CORRECT_FINES_SQL,
        "yearly_circulation": statistics.YEARLY_CIRCULATION_SQL,
        "apply_defaults": lending.APPLY_DEFAULTS_SQL,
        "check_row_rules": integrity.CHECK_ROW_RULES_SQL,
        "check_unique": integrity.CHECK_UNIQUE_SQL,
        "check_foreign_keys": integrity.CHECK_FOREIGN_KEYS_SQL,
        "checkout_guard": integrity.CHECKOUT_GUARD_SQL,
        "integrity_audit": integrity.INTEGRITY_AUDIT_SQL,
        "delete_cascade": integrity.DELETE_CASCADE_SQL,
        "delete_set_null": integrity.DELETE_SET_NULL_SQL,
        "resolve_title_exact": resolve.RESOLVE_TITLE_EXACT_SQL,
        "attach_titles": resolve.ATTACH_TITLES_SQL,
        "delete_reviews": reviews.DELETE_REVIEWS_SQL,
        "apply_review_deletions": reviews.APPLY_REVIEW_DELETIONS_SQL,
        "generate_students": generate.GENERATE_STUDENTS_LIKE_STORED_SQL,
        "generate_librarians": generate.GENERATE_LIBRARIANS_LIKE_STORED_SQL,
    }
