"""Test ties, nulls and rounding in reports against hand-computed results for small inputs."""

from datetime import datetime
from decimal import Decimal

import pytest

from millrace.plans import access_log, finance, sessions, word_lists
from millrace.queries.inputs import SCHEMAS, TODAY
from tests.compare import assert_rows


@pytest.fixture
def lines(frame):
    def create_lines_df(*raw_lines):
        rows = [
            (line_id, "file", TODAY, line) for line_id, line in enumerate(raw_lines)
        ]
        return frame(
            "line_id bigint, file_name string, landed_on date, line string", *rows
        )

    return create_lines_df


def test_finance_reports(lines):
    raw_df = lines(
        "Fiscal year,Net profit,Domestic sales,Export sales",
        "2003,1000,1,0.01",
        "2001,0.01,1,0",
        ",-499.98,,5",
        "2002,500,,",
        "2004,,2,2",
        "2005,0,3,",
    )
    statements_df = finance.parse_statements(raw_df, finance.parse_file_headers(raw_df))
    assert_rows(
        finance.profit_ranking(statements_df).select(
            "fiscal_year", "profit_change", "change_rank"
        ),
        [
            (None, None, 4),
            (2001, Decimal("499.99"), 2),
            (2002, Decimal("499.99"), 2),
            (2003, Decimal("500.00"), 1),
            (2004, None, 4),
            (2005, None, 4),
        ],
    )
    assert_rows(
        finance.profit_band_summary(statements_df).drop("file_name"),
        [
            (
                finance.LOW_PROFIT_LABEL,
                3,
                Decimal("1.01"),
                Decimal("500.00"),
                2001,
                2003,
            ),
            (finance.LOSS_LABEL, 0, None, Decimal("-499.98"), None, None),
            (
                finance.ZERO_PROFIT_LABEL,
                2,
                Decimal("4.00"),
                Decimal("0.00"),
                2004,
                2005,
            ),
        ],
    )


def test_session_reports(frame):
    log_df = frame(
        SCHEMAS["session_log"],
        (1, 1, "a", "29-FEB-2024 23:59", "purchase", 3.0),
        (2, 1, "a", "01-Mar-2024 00:01", "purchase", -1.5),
        (3, 1, "a", "30-Feb-2024 10:00", "Purchase", 100.0),
        (4, 2, "a", "01-Mar-2024 10:00", "purchase", float("nan")),
        (5, None, None, "01-Mar-2024 24:00", "purchase", None),
        *[(6, 3, f"s{n}", "01-Mar-2024 10:00", "view", 9.0) for n in range(5)],
    )
    assert_rows(sessions.session_overview(log_df), [(6, 17.14, 2, 1.5, 0.75)])
    assert_rows(sessions.sessions_per_user(log_df), [(1, 1), (2, 1), (3, 5), (None, 0)])
    assert_rows(
        sessions.session_durations(log_df).filter("user_id IS DISTINCT FROM 3"),
        [
            (1, "a", 3, datetime(2024, 2, 29, 23, 59), datetime(2024, 3, 1, 0, 1), 120),
            (2, "a", 1, datetime(2024, 3, 1, 10), datetime(2024, 3, 1, 10), 0),
            (None, None, 1, None, None, None),
        ],
    )


def test_access_log_reports(lines):
    requests = [("1.1.1.1", "get /b", 200, 40), ("1.1.1.2", "JUNK", 204, 0)]
    requests += [("1.1.1.1", f"GET /{target}", 404, 0) for target in "bbaaaBBBccddee"]
    log_lines = [
        '{} - - [01/Jul/2024] "{}" {} {}'.format(*request) for request in requests
    ]
    parsed_df = access_log.parse_access_log(
        lines(*log_lines, '1.1.1.3 - - [t] "GET /" 200 -')
    )
    # The mean of 2.5 bytes and the success rate of 6.25% both round to even.
    assert_rows(access_log.traffic_summary(parsed_df), [(16, 2, 2, 1, 6.2)])
    assert_rows(
        access_log.top_endpoints(parsed_df),
        [(1, "/B", 3), (2, "/a", 3), (3, "/b", 3), (4, "/c", 2), (5, "/d", 2)],
    )
    status_counts = [("status", "200", 1), ("status", "204", 1), ("status", "404", 14)]
    method_counts = [("method", "get", 1), ("method", "GET", 14)]
    assert_rows(access_log.request_counts(parsed_df), status_counts + method_counts)


def test_word_list_reports(lines):
    # The entries are synthetic test data.
    words_df = word_lists.extract_words(
        lines(" ١٢\t", "", "x²", "ёж", "é", "abc", "abc", "a😀c", "123")
    )
    assert_rows(
        word_lists.length_and_class_profile(words_df), [(8, 2, 0.5, 2, 3, 2, 3)]
    )
    assert_rows(
        word_lists.top_patterns(words_df, k=2),
        [("length", 1, "2", 4), ("length", 2, "3", 4)]
        + [("prefix", 1, "abc", 2), ("prefix", 2, "123", 1)]
        + [("suffix", 1, "abc", 2), ("suffix", 2, "123", 1)],
    )
    assert_rows(
        word_lists.longest_and_shortest_words(words_df, k=2),
        [("longest", 1, "123", 3), ("longest", 2, "abc", 3)]
        + [("shortest", 1, "é", 2), ("shortest", 2, "x²", 2)],
    )
