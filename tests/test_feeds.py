"""Tests for feed readers. All malformed response bodies and edge-case records are synthetic."""

import json
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from payladder import Landing, Warehouse
from payladder.queries import audits, feeds
from payladder.sources.schemas import (
    DEAL_DETAILS,
    DEAL_PAGES,
    PROJECT_RULES,
    SURVEY_PULLS,
    TIME_PAGES,
)
from tests.building import (
    LOOKUPS,
    count_rows,
    make_deal_page,
    deal_record,
    make_deal_detail,
    make_time_entry,
    write_input_files,
    page,
    make_survey_pull,
    make_survey_response,
    rows_of,
    time_page,
)
from tests.comparing import get_physical_plan

VALID_BODY = json.dumps({"results": [deal_record("1"), deal_record("2")]})
UNPARSEABLE_BODIES = [
    None,
    "",
    "null",
    "<html>timed out</html>",
    VALID_BODY[:-1],
    VALID_BODY[: len(VALID_BODY) * 3 // 4],
    VALID_BODY + "}",
    VALID_BODY + VALID_BODY,
    VALID_BODY + ',"more":{}',
    VALID_BODY + '],"closed":true} junk',
    VALID_BODY + '],"more":[{}',
    VALID_BODY + ',{"status":"frame"}]}',
    '{}],"objects":[' + VALID_BODY,
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    VALID_BODY[:-1] + ', "status": "error"}',
    '{"results": "none"}',
    '{"results": [{"id": "1"}, 5]}',
]


def test_unparseable_pages_yield_no_records_and_are_quarantined(spark, tmp_path):
    bodies = [
        *UNPARSEABLE_BODIES,
        f" {VALID_BODY}\n",
        "{}",
        '{"results": [], "status": "ok"}',
    ]
    location = write_input_files(
        tmp_path,
        {DEAL_PAGES: [page(page_id, body) for page_id, body in enumerate(bodies)]},
    )

    records_df = feeds.read_deal_pages(spark, location, quarantine=location)
    quarantined_df = Warehouse(spark, location).read(DEAL_PAGES.quarantine)

    assert count_rows(records_df, "page_id", "deal_id") == Counter(
        [(len(UNPARSEABLE_BODIES), "1"), (len(UNPARSEABLE_BODIES), "2")]
    )
    assert dict(rows_of(quarantined_df, "page_id", "raw")) == dict(
        enumerate(UNPARSEABLE_BODIES)
    )


def test_parsing_preserves_raw_values(spark, tmp_path):
    amounts = ["12000000.50", "1e3", "-0.10", "12345678901234567890"]
    deal_name = r"é \"amount\": 1.50"
    records = ",".join(
        f'{{"id": 7, "properties": {{"amount" : {amount}, "dealname": "{deal_name}"}}}}'
        for amount in amounts
    )
    location = write_input_files(
        tmp_path, {DEAL_PAGES: [page(1, f'{{"results": [{records}, null]}}')]}
    )

    actual = rows_of(
        feeds.read_deal_pages(spark, location), "deal_id", "amount", "dealname"
    )

    assert actual == [
        *(("7", amount, 'é "amount": 1.50') for amount in amounts),
        (None, None, None),
    ]


def test_json_and_parquet_feeds_return_same_rows(spark, tables, tmp_path):
    archive = Landing(spark, tables)
    landing = Landing(spark, str(tmp_path))
    landing.deliver(DEAL_PAGES, archive.read(DEAL_PAGES))

    assert count_rows(landing.read(DEAL_PAGES)) == count_rows(archive.read(DEAL_PAGES))
    with pytest.raises(FileNotFoundError):
        landing.read(TIME_PAGES)


def test_uses_only_latest_record_per_deal(spark, tmp_path):
    initial_records = [
        deal_record(deal_id) for deal_id in ("lost", "broken", "repriced")
    ]
    updated_records = [
        deal_record("lost", dealstage="closedlost"),
        deal_record("broken", "TBD"),
        deal_record("repriced", "1"),
    ]
    updated_records += [
        deal_record("repriced", ""),
        deal_record("shouted", dealstage="ClosedWon"),
        deal_record(None),
    ]
    location = write_input_files(
        tmp_path,
        {
            DEAL_PAGES: [
                make_deal_page(2, *updated_records),
                make_deal_page(1, *initial_records),
            ],
            **LOOKUPS,
        },
    )

    won_df = feeds.closed_won_deals(spark, location, start=None, end=None)
    rejected_df = feeds.rejected_deals(spark, location, quarantine=location)
    raw_by_deal_id = dict(
        rows_of(
            Warehouse(spark, location).read(DEAL_PAGES.quarantine), "deal_id", "raw"
        )
    )

    assert get_physical_plan(won_df).count("from_json(") == 1
    assert rows_of(won_df, "deal_id", "deal_amount", "consultant_id") == [
        ("repriced", 0, "SELLER")
    ]
    assert count_rows(rejected_df) == Counter(
        [(2, 1, "broken", "bad_amount"), (2, 5, None, "missing_id")]
    )
    assert json.loads(raw_by_deal_id["broken"]) == updated_records[1]


def test_deals_are_filtered_by_utc_timestamp_but_assigned_period_by_local_date(
    spark, tmp_path
):
    late_deal = deal_record(
        "late",
        closedate="2025-06-30T23:30:00-05:00",
        dealname="Non-RECURRING",
        hubspot_owner_id="7 ",
    )
    location = write_input_files(
        tmp_path,
        {DEAL_PAGES: [make_deal_page(1, late_deal, deal_record("early"))], **LOOKUPS},
    )
    cutoff = datetime(2025, 7, 1, 4, 30, tzinfo=UTC)

    filtered_df = feeds.closed_won_deals(spark, location, start=cutoff, end=None)

    assert rows_of(
        filtered_df, "close_date", "quarter", "is_recurring_business", "consultant_id"
    ) == [(date(2025, 6, 30), 2, True, "UNKNOWN")]
    assert feeds.closed_won_deals(spark, location, start=None, end=cutoff).count() == 2


def test_collaborators_come_from_latest_parseable_detail(spark, tmp_path):
    details = [
        make_deal_detail(1, "A", "9"),
        make_deal_detail(2, "A", " 8;;8 ;7;x;y"),
        page(3, '{"id": "A"'),
    ]
    details += [make_deal_detail(4, "B", "8"), make_deal_detail(5, "B", None)]
    pages = [make_deal_page(1, deal_record("A"), deal_record("B"))]
    location = write_input_files(
        tmp_path, {DEAL_PAGES: pages, DEAL_DETAILS: details, **LOOKUPS}
    )

    assert count_rows(
        feeds.normalize_deals(spark, location),
        "deal_id",
        "consultant_id",
        "participation_type",
    ) == {
        ("A", "SELLER", "Owner"): 1,
        ("A", "SELLER", "Collaborator"): 1,
        ("A", "HELPER", "Collaborator"): 1,
        ("A", "UNKNOWN", "Collaborator"): 2,
        ("B", "SELLER", "Owner"): 1,
    }


def test_normalize_time_entries_derives_week_and_period(spark, tmp_path):
    entries = [
        make_time_entry("new year", at="2024-12-30T00:00:00Z"),
        make_time_entry("sunday", -0.5, at="2025-04-06T23:59:59Z"),
    ]
    entries += [
        make_time_entry("bare", user={}, task={}),
        make_time_entry("nobody", user=None),
    ]
    location = write_input_files(
        tmp_path,
        {TIME_PAGES: [time_page(1, *entries), time_page(2, *entries)], **LOOKUPS},
    )

    assert sorted(rows_of(feeds.normalize_time_entries(spark, location))) == [
        (
            "CLK_bare",
            "UNKNOWN",
            "PROJ_UNKNOWN",
            date(2025, 6, 23),
            date(2025, 6, 27),
            1,
            2,
            2025,
            26,
        ),
        (
            "CLK_new year",
            "ANA",
            "ATLAS",
            date(2024, 12, 30),
            date(2025, 1, 3),
            1,
            4,
            2024,
            1,
        ),
        (
            "CLK_sunday",
            "ANA",
            "ATLAS",
            date(2025, 3, 31),
            date(2025, 4, 4),
            -0.5,
            2,
            2025,
            14,
        ),
    ]


def test_read_time_entries_filters_by_assignee(spark, tmp_path):
    entries = [
        make_time_entry("first", at="2025-04-01T00:00:00Z"),
        make_time_entry("too early", at="2025-03-31T23:59:59.999Z"),
    ]
    entries += [make_time_entry("other", user={"email": "Ana@firm.example"})]
    location = write_input_files(tmp_path, {TIME_PAGES: [time_page(1, *entries)]})

    assert rows_of(
        feeds.read_time_entries(spark, location, assignee="ana@firm.example"),
        "entry_id",
    ) == [("first",)]


def test_project_rules_match_literal_keywords_in_priority_order(spark, tmp_path):
    keywords = ["Atlas Labs", "ATLAS", "r+d (100%)", "añejo"]
    rules = [
        (priority, "time", keyword, f"P{priority}")
        for priority, keyword in enumerate(keywords)
    ]
    task_names = [
        "atlas labs call",
        "Atlas",
        "R+D (100%) kickoff",
        "rrd (100)",
        "AÑEJO",
        "anejo  atlsa",
        "xy",
        None,
    ]
    entries = [
        make_time_entry(str(index), task={"name": name})
        for index, name in enumerate(task_names)
    ]
    inputs = {
        TIME_PAGES: [time_page(1, *entries)],
        PROJECT_RULES: [*reversed(rules), (9, "survey", "xy", "P9")],
    }
    location = write_input_files(tmp_path, inputs)

    matches_df = feeds.match_projects(spark, location).filter("matching_rules > 0")

    assert count_rows(
        matches_df, "source_text", "matching_rules", "project_id"
    ) == Counter(
        [
            ("atlas labs call", 2, "P0"),
            ("Atlas", 1, "P1"),
            ("R+D (100%) kickoff", 1, "P2"),
            ("AÑEJO", 1, "P3"),
        ]
    )
    assert rows_of(feeds.suggest_project_rules(spark, location)) == [
        ("anejo  atlsa", 1, "añejo", "P3", 1)
    ]


def test_rejected_responses_report_first_validation_failure(spark, tmp_path):
    empty_answer = {"textAnswers": {"answers": []}, "scaleAnswer": {"answer": 5}}
    responses = [
        make_survey_response("padded", "Atlas", "Client", " 5 "),
        make_survey_response("out of range", "Atlas", "Client", "9"),
        make_survey_response("unanswered"),
        make_survey_response("other question empty", answers={"q7": empty_answer}),
        make_survey_response("fraction", "Atlas", "Client", "4.5"),
        make_survey_response("empty", answers={"q2": empty_answer}),
        make_survey_response(
            "undated", "Atlas", "Client", "4.5", lastSubmittedTime="ayer"
        ),
        make_survey_response(None, lastSubmittedTime=None),
    ]
    pulls = [
        make_survey_pull(1, make_survey_response(None)),
        make_survey_pull(2, *responses),
        make_survey_pull(3, make_survey_response(None), form_body="<html>"),
    ]
    location = write_input_files(tmp_path, {SURVEY_PULLS: pulls})

    assert dict(
        rows_of(feeds.rejected_surveys(spark, location), "position", "reason")
    ) == {
        4: "bad_rating",
        5: "empty_answer",
        6: "bad_time",
        7: "missing_id",
    }


def test_extract_answers_uses_only_first_question_matching_label(spark, tmp_path):
    titles = (
        "Calificacion General",
        "Datos del CLIENTE",
        "Cliente",
        "1. NOMBRE DEL PROYECTO",
    )
    choice_answer = {
        "choiceAnswers": {"answers": [{"value": " Atlas"}, {"value": "Otro"}]}
    }
    response = make_survey_response(
        "r", answers={"q0": choice_answer, "q2": choice_answer, "q3": choice_answer}
    )
    location = write_input_files(
        tmp_path, {SURVEY_PULLS: [make_survey_pull(1, response, titles=titles)]}
    )

    assert sorted(
        rows_of(
            feeds.extract_answers(spark, location),
            "field",
            "question_id",
            "answer_value",
        )
    ) == [
        ("client", "q1", ""),
        ("project", "q3", " Atlas"),
        ("stars", None, "0"),
    ]


def test_classifies_pagination_as_complete_broken_or_looping(spark, tmp_path):
    cursor_chains = {
        1: [(None, "wrong"), (None, "a"), ("a", ""), ("", None), ("stray", "a")],
        2: [(None, "a"), ("a", "gone"), ("later", None)],
        3: [(None, "a"), ("a", "b"), ("b", "a")],
        4: [("a", None)],
    }
    links = [
        (pull_id, *link) for pull_id, chain in cursor_chains.items() for link in chain
    ]
    pages = [
        page(
            page_id,
            {"results": [{}, {}], "paging": {"next": {"after": next_cursor}}},
            pull_id=pull_id,
            after_cursor=cursor,
        )
        for page_id, (pull_id, cursor, next_cursor) in enumerate(links)
    ]
    pages += [page(90, None, pull_id=1, after_cursor="a"), page(91, None, pull_id=5)]

    assert sorted(
        rows_of(
            audits.deal_pull_completeness(
                spark, write_input_files(tmp_path, {DEAL_PAGES: pages})
            )
        )
    ) == [
        (1, "complete", 3, 6, 1, None),
        (2, "broken", 2, 4, 1, "gone"),
        (3, "loop", 3, 6, 0, None),
        (4, "broken", 0, 0, 1, None),
        (5, "broken", 0, 0, 0, None),
    ]


def test_unquoted_numbers_are_preserved_verbatim_in_every_field(spark, tmp_path):
    records = '{"id":10.10,"properties":{"dealname":12000000.50}},{"id" : 10.1,"properties":{"dealname":-0}}'
    deals_body = f'{{"results":[{records}]}}'
    entries_body = r'{"data":[{"id":1E3,"start":1750000000000,"description":12000000.50,"task":{"name":"\"id\": 1.50"}}]}'
    location = write_input_files(
        tmp_path,
        {DEAL_PAGES: [page(1, deals_body)], TIME_PAGES: [page(1, entries_body)]},
    )

    assert rows_of(feeds.read_deal_pages(spark, location), "deal_id", "dealname") == [
        ("10.10", "12000000.50"),
        ("10.1", "-0"),
    ]
    assert rows_of(
        feeds.read_time_entries(spark, location), "entry_id", "description", "task_name"
    ) == [("1E3", "12000000.50", '"id": 1.50')]


@pytest.mark.parametrize(
    "reader",
    [
        feeds.read_deal_pages,
        feeds.read_deal_collaborators,
        feeds.read_time_entries,
        feeds.read_form_responses,
    ],
)
def test_reader_result_does_not_reparse_feed(spark, tmp_path, reader):
    assert "from_json" not in get_physical_plan(
        reader(spark, write_input_files(tmp_path, {}))
    )
