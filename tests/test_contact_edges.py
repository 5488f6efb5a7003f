"""Hand-derived edge cases of the contact-fact build, including where the two builds differ."""

import datetime as dt
from dataclasses import replace

import pytest

from callfold.plans import bots, claims, contacts, journeys, post_call, reports, segments
from tests import builders as b
from tests.builders import CFG, DAY, NOON


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is not None, str(v)) for v in t])


def human(spark, version, segs, bot_rows=(), dims=()):
    legs = segments.agent_segments(b.segments(spark, *segs), CFG)
    enriched = segments.enrich_segments(legs, b.skill_dim(spark, *dims), CFG)
    bot_df = b.bot_sessions(spark, *bot_rows)
    if version == "v1":
        markets = bots.first_build_markets(bot_df)
    else:
        markets = bots.daily_markets(bots.bot_daily_sessions(bot_df, CFG))
    return segments.human_conversations(enriched, markets, version)


def test_equal_handle_times_merge_and_lists_follow_handle_time(spark):
    segs = [
        {"queue_name": "Q1", "talk_time_second": 100, "held_time_second": None, "agent_bp_number": 7},
        {"queue_name": "Q1", "talk_time_second": 100, "held_time_second": None, "agent_bp_number": 7},
        {"queue_name": "Q1", "talk_time_second": 60, "held_time_second": 40, "agent_bp_number": 7},
        {"queue_name": "Q2", "talk_time_second": 300, "held_time_second": 0, "agent_bp_number": None},
    ]
    assert segments.agent_segments(b.segments(spark, *segs), CFG).count() == 2
    (row,) = human(spark, "v1", segs).collect()
    assert row["skill_name"] == ["Q2", "Q1"]
    assert row["aht_by_skill"] == [300, 100]
    assert row["bp_executive_num"] == [7]
    assert [r["skill_name"] for r in row["skill_lookup"]] == ["Q2", "Q1"]


def test_window_bounds_on_leg_dates(spark):
    dates = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 24), dt.date(2024, 1, 25)]
    segs = [{"conversation_id": f"c{i}", "conversation_date": d} for i, d in enumerate(dates)]
    kept = segments.agent_segments(b.segments(spark, *segs), CFG)
    assert sorted(r["call_date"] for r in kept.collect()) == dates[1:3]


def test_cargo_null_queue_null_talk_and_outbound_are_dropped(spark):
    segs = [
        {"queue_name": "Cargo_x"},
        {"queue_name": None},
        {"talk_time_second": None},
        {"originating_direction_type": "outbound"},
        {"factory_name": "konecta"},
    ]
    assert segments.agent_segments(b.segments(spark, *segs), CFG).count() == 0


def test_queue_names_match_after_trimming_any_white_space(spark):
    legs = segments.agent_segments(b.segments(spark, {"queue_name": "\tQ1"}), CFG)
    dims = b.skill_dim(spark, {"Nombre_de_Cola": "Q1 ", "Division": "d"}, {"Nombre_de_Cola": " q1"})
    (row,) = segments.enrich_segments(legs, dims, CFG).collect()
    assert row["skill_name"] == "\tQ1"
    assert row["Division"] == "d"


def test_identical_dimension_rows_collapse_and_conflicting_ones_multiply(spark):
    legs = segments.agent_segments(b.segments(spark, {}), CFG)
    dims = b.skill_dim(spark, {"Division": "main"}, {"Division": "main"}, {"Division": "alt"})
    enriched = segments.enrich_segments(legs, dims, CFG)
    assert sorted(r["Division"] for r in enriched.collect()) == ["alt", "main"]


def test_bot_rows_on_two_days_repeat_legs_only_in_second_build(spark):
    bot_rows = [
        {"conversation_id": "c1", "is_has_queue": 1},
        {"conversation_id": "c1", "is_has_queue": 1, "conversation_start_datetime": NOON + dt.timedelta(days=1)},
    ]
    (v1,) = human(spark, "v1", [{}], bot_rows).collect()
    (v2,) = human(spark, "v2", [{}], bot_rows).collect()
    assert v1["skill_name"] == ["Q1"]
    assert v2["skill_name"] == ["Q1", "Q1"]
    assert len(v2["skill_lookup"]) == len(v2["factory_name"]) == len(v2["aht_by_skill"]) == 2


def test_outbound_bot_row_gives_a_market_only_in_first_build(spark):
    bot_rows = [{"conversation_id": "c1", "originating_direction_type": "outbound", "market_code": "BR"}]
    assert human(spark, "v1", [{}], bot_rows).first()["market_code"] == "BR"
    assert human(spark, "v2", [{}], bot_rows).first()["market_code"] is None


def unified(spark, version, segs, bot_rows):
    h = human(spark, version, segs, bot_rows)
    bot_df = b.bot_sessions(spark, *bot_rows)
    if version == "v1":
        contained = bots.contained_sessions_v1(bot_df, CFG)
    else:
        contained = bots.contained_sessions_v2(bots.bot_daily_sessions(bot_df, CFG))
    return contacts.unify_contacts(h, contained, version)


def test_repeated_contained_rows(spark):
    bot_rows = [{"conversation_id": "b1"}, {"conversation_id": "b1", "conversation_start_datetime": NOON.replace(hour=13)}]
    assert rows(unified(spark, "v1", [], bot_rows), "is_human") == [("NOT_HUMAN",), ("NOT_HUMAN",)]
    assert rows(unified(spark, "v2", [], bot_rows), "is_human") == [("NOT_HUMAN",)]


def test_human_and_messaging_bot_sharing_an_id(spark):
    bot_rows = [{"conversation_id": "c1", "channel_type": "message"}]
    assert rows(unified(spark, "v1", [{}], bot_rows), "is_human", "channel_type") == [
        ("HUMAN", None),
        ("NOT_HUMAN", "bot_wsp"),
    ]
    assert rows(unified(spark, "v2", [{}], bot_rows), "is_human", "channel_type") == [("BOTH", "bot_wsp")]


def test_web_sessions_are_contained_only_in_second_build(spark):
    bot_df = b.bot_sessions(spark, {"channel_type": "web"})
    assert bots.contained_sessions_v1(bot_df, CFG).count() == 0
    assert bots.contained_sessions_v2(bots.bot_daily_sessions(bot_df, CFG)).count() == 1


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_human_leg_with_null_id_is_not_human(spark, version):
    out = unified(spark, version, [{"conversation_id": None}], [{"conversation_id": "b1"}])
    assert rows(out, "conversation_id", "is_human") == [(None, "NOT_HUMAN"), ("b1", "NOT_HUMAN")]


def test_solve_time_counts_whole_second_boundaries(spark):
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    tickets = [
        {"ticket_id": "1", "created_dt": base, "solved_dt": base + dt.timedelta(seconds=10)},
        {"ticket_id": "2", "created_dt": base, "solved_dt": base + dt.timedelta(seconds=11)},
        {"ticket_id": "3", "created_dt": base + dt.timedelta(microseconds=900_000), "solved_dt": base + dt.timedelta(seconds=11, microseconds=100_000)},
        {"ticket_id": "4", "created_dt": base, "solved_dt": None},
    ]
    kept = claims.eligible_claims(b.claims(spark, *tickets), CFG, "v1")
    assert sorted(r["ticket_id"] for r in kept.collect()) == ["2", "3"]


def test_tag_rules(spark):
    tickets = [
        {"ticket_id": "1", "tag_list": None},
        {"ticket_id": "2", "tag_list": "a,project-child"},
        {"ticket_id": "3", "tag_list": "MONOQUEBRADO"},
        {"ticket_id": "4", "tag_list": "x,multiquebrado"},
    ]
    kept = claims.eligible_claims(b.claims(spark, *tickets), CFG, "v1")
    assert [r["ticket_id"] for r in kept.collect()] == ["3"]


def test_exception_group_keeps_only_its_form(spark):
    tickets = [
        {"ticket_id": "1", "agent_group_name": "HVC KON BR", "contact_form_name": "special services"},
        {"ticket_id": "2", "agent_group_name": "HVC KON BR", "contact_form_name": "Web"},
        {"ticket_id": "3", "agent_group_name": "Other", "contact_form_name": "Special Services"},
        {"ticket_id": "4", "agent_group_name": "Other", "contact_form_name": "Web"},
        {"ticket_id": "5", "agent_group_name": "Suporte N2"},
        {"ticket_id": "6", "agent_name": "skyward AIRLINES"},
        {"ticket_id": "7", "subject_desc": "a Test Gope b"},
    ]
    kept = claims.eligible_claims(b.claims(spark, *tickets), CFG, "v1")
    assert sorted(r["ticket_id"] for r in kept.collect()) == ["1", "4"]


def test_future_tickets_only_in_second_build(spark):
    future = {"created_dt": dt.datetime(2027, 2, 1), "solved_dt": dt.datetime(2027, 2, 2)}
    tickets = b.claims(spark, future)
    assert claims.eligible_claims(tickets, CFG, "v1").count() == 0
    assert claims.eligible_claims(tickets, CFG, "v2").count() == 1


def test_ticket_rollup_takes_latest_values(spark):
    day1 = dt.datetime(2024, 2, 1, 9)
    day2 = dt.datetime(2024, 2, 2, 9)
    tickets = [
        {"created_dt": day1, "solved_dt": day1 + dt.timedelta(minutes=5), "language_name": "PT-BR",
         "claim_ai_typification": "A", "factory_name": None},
        {"created_dt": day2, "solved_dt": day2 + dt.timedelta(minutes=5), "language_name": None,
         "claim_ai_typification": None, "factory_name": None},
    ]
    (row,) = claims.case_rollup(claims.eligible_claims(b.claims(spark, *tickets), CFG, "v1"), CFG).collect()
    assert row["call_date"] == dt.date(2024, 2, 1)
    assert row["market_code"] == "SSC"
    assert row["cat_bot"] == "A"
    assert row["factory_name"] == ["NO_FACTORY"]
    assert (row["channel_type"], row["is_human"]) == ("CASES", "HUMAN")


def test_agents_sort_as_text_with_null_first(spark):
    calls = [
        {"conversation_id_original": "c1_9", "first_category": "A"},
        {"conversation_id_original": "c1_10", "first_category": "B"},
    ]
    (row,) = post_call.post_call_rollup(b.post_call(spark, *calls), CFG).collect()
    assert [a["agent_id"] for a in row["all_agents"]] == ["10", "9"]
    assert row["first_category"] == "B"
    calls.append({"conversation_id_original": "c1", "first_category": None})
    (row,) = post_call.post_call_rollup(b.post_call(spark, *calls), CFG).collect()
    assert [a["agent_id"] for a in row["all_agents"]] == [None, "10", "9"]
    assert row["first_category"] is None


def test_post_call_rows_are_kept_by_load_time(spark):
    calls = [
        {"conversation_id": "old", "load_datetime": dt.datetime(2023, 12, 31, 23)},
        {"conversation_id": "late", "load_datetime": dt.datetime(2024, 1, 25, 0)},
        {"conversation_id": "kept", "load_datetime": dt.datetime(2024, 1, 24, 23)},
    ]
    out = post_call.post_call_rollup(b.post_call(spark, *calls), CFG)
    assert [r["conversation_id"] for r in out.collect()] == ["kept"]


def test_ticket_gets_post_call_category_only_in_second_build(spark):
    src = b.sources(
        spark,
        tickets=[{"ticket_id": "900", "claim_ai_subtypification": None}],
        calls=[{"conversation_id": "900", "conversation_id_original": "900_1", "first_category": "A"}],
    )
    v1 = contacts.contact_fact(src, CFG, "v1").collect()
    v2 = contacts.contact_fact(src, CFG, "v2").collect()
    assert [r["cat_pca"] for r in v1] == [None]
    assert [r["cat_pca"] for r in v2] == ["A"]


def fact_markets(spark, version, codes, countries=({"sagg": "Q1", "country": "cl"},), segs_extra=None):
    bot_rows = [
        {"conversation_id": f"c{i}", "market_code": code, "is_has_queue": 1, "originating_direction_type": "inbound"}
        for i, code in enumerate(codes)
    ]
    segs = [{"conversation_id": f"c{i}", **(segs_extra or {})} for i in range(len(codes))]
    src = b.sources(spark, segs=segs, bots=bot_rows, countries=countries)
    return rows(contacts.contact_fact(src, CFG, version), "conversation_id", "mercado", "market_code")


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_market_assignment(spark, version):
    assert fact_markets(spark, version, ["BR", "PE", None]) == [
        ("c0", "BR", "BR"),
        ("c1", "SSC", "PE"),
        ("c2", "CL", "CL"),
    ]


def test_empty_market_code(spark):
    assert fact_markets(spark, "v1", [""]) == [("c0", "SSC", "")]
    assert fact_markets(spark, "v2", [""]) == [("c0", "CL", "")]


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_no_market_and_no_skills(spark, version):
    src = b.sources(spark, bots=[{"conversation_id": "b1", "market_code": None}])
    assert rows(contacts.contact_fact(src, CFG, version), "mercado", "market_code") == [("SSC", "SSC")]


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_repeated_country_keys_repeat_the_contact(spark, version):
    countries = ({"sagg": "Q1", "country": "cl"}, {"sagg": "Q1", "country": "pe"})
    assert fact_markets(spark, version, [None], countries) == [("c0", "CL", "CL"), ("c0", "PE", "PE")]


def test_channel_volume_counts_missing_weights_as_one(spark):
    vf = b.volume_facts(spark, {"factor": 2}, {"factor": None}, {"factor": 0}, {"call_date": dt.date(2024, 5, 1)})
    assert rows(reports.channel_volume(vf, 2025), "canal", "total_registros", "volumen_total") == [("voz", 3, 3)]


def test_queue_profile_and_zones(spark):
    segs = [{"queue_name": "KON_BR_ES", "conversation_id": f"a{i}"} for i in range(100)]
    segs += [{"queue_name": "KON_BR_X", "conversation_id": f"b{i}"} for i in range(99)]
    segs += [{"queue_name": "EPA_TRIGGER"}, {"queue_name": "X_GSS_Y"}, {"queue_name": None}]
    profile = reports.queue_profile(b.segments(spark, *segs), CFG)
    assert rows(profile, "queue_name", "fabrica", "idioma", "n") == [
        ("KON_BR_ES", "KON_BR", "ES", 100),
        ("KON_BR_X", "KON_BR", "PT", 99),
    ]
    zones = reports.queue_zones(profile, CFG)
    assert rows(zones, "queue_name", "zona") == [("KON_BR_ES", "SSC")]


def test_unify_keeps_aligned_lists_and_never_null_markets(spark):
    src = b.sources(
        spark,
        segs=[{}, {"queue_name": "Q2", "talk_time_second": 5}, {"conversation_id": None}],
        bots=[{"conversation_id": "c1", "conversation_start_datetime": NOON + dt.timedelta(days=d)} for d in range(3)],
        tickets=[{}],
        calls=[{}],
        dims=[{}],
        countries=[{}],
    )
    for version in ("v1", "v2"):
        for r in contacts.contact_fact(src, CFG, version).collect():
            assert r["mercado"] is not None and r["market_code"] is not None
            if r["skill_lookup"] is not None:
                assert len(r["skill_lookup"]) == len(r["skill_name"]) == len(r["factory_name"])


def test_day_constant_is_inside_the_window():
    assert CFG.start <= DAY < CFG.as_of


def test_agent_category_mix_matches_post_call_agents_to_their_legs(spark):
    from dataclasses import replace

    cfg = replace(CFG, as_of=dt.date(2024, 3, 1))
    legs = segments.agent_segments(
        b.segments(
            spark,
            {"conversation_id": "c1", "agent_bp_number": 7, "conversation_date": dt.date(2024, 1, 31)},
            {"conversation_id": "c1", "agent_bp_number": 7, "conversation_date": dt.date(2024, 2, 1), "queue_name": "Q2"},
            {"conversation_id": "c2", "agent_bp_number": 8, "conversation_date": dt.date(2024, 2, 10)},
        ),
        cfg,
    )
    calls = b.post_call(
        spark,
        {"conversation_id": "c1", "conversation_id_original": "c1_7", "first_category": "A"},
        {"conversation_id": "c1", "conversation_id_original": "c1_7", "first_category": "A"},
        {"conversation_id": "c1", "conversation_id_original": "c1_8"},
        {"conversation_id": "c2", "conversation_id_original": "c2_8", "first_category": None},
        {"conversation_id": "c2", "conversation_id_original": "c2_x"},
        {"conversation_id": "c2", "conversation_id_original": "c2"},
        {"conversation_id": "c3", "conversation_id_original": "c3_7"},
    )
    out = post_call.agent_category_mix(calls, legs, cfg)
    assert rows(out, "agent_bp_number", "call_month", "first_category", "conversations", "category_rows") == [
        (7, dt.date(2024, 1, 1), "A", 1, 2),
        (8, dt.date(2024, 2, 1), None, 1, 1),
    ]


def test_ticket_reopen_rate(spark):
    hour = dt.timedelta(hours=1)
    records = b.claims(
        spark,
        {"ticket_id": "1", "created_dt": NOON, "solved_dt": NOON + hour, "agent_group_name": "G1"},
        {"ticket_id": "1", "created_dt": NOON + 2 * hour, "solved_dt": None, "agent_group_name": "G9"},
        {"ticket_id": "2", "created_dt": NOON, "solved_dt": NOON - hour, "agent_group_name": "G1"},
        {"ticket_id": "3", "created_dt": NOON, "solved_dt": NOON + hour, "agent_group_name": None},
        {"ticket_id": "3", "created_dt": NOON, "solved_dt": None, "agent_group_name": "G2"},
        {"ticket_id": "4", "created_dt": dt.datetime(2023, 12, 31), "agent_group_name": "G1"},
        {"ticket_id": None, "created_dt": NOON, "agent_group_name": "G1"},
    )
    out = claims.ticket_reopen_rate(records, CFG)
    month = dt.date(2024, 1, 1)
    assert rows(out, "agent_group_name", "created_month", "tickets", "solved_tickets", "reopened_tickets") == [
        ("G1", month, 2, 1, 1),
        ("G2", month, 1, 1, 0),
    ]


def test_daily_volume_and_version_difference_with_null_ids_and_repeated_country_keys(spark):
    segs = [{"conversation_id": "c1"}, {"conversation_id": None}]
    sources = b.sources(spark, segs=segs, countries=[{"sagg": "Q1", "country": "cl"}, {"sagg": "Q1", "country": "pe"}])
    first, second = (contacts.contact_list(sources, CFG, version) for version in ("v1", "v2"))
    # Two countries for the queue give each of the two contacts a row of its own for either.
    daily = reports.fact_daily_volume(second)
    assert rows(daily, "mercado", "is_human", "contacts") == [
        ("CL", "HUMAN", 1), ("CL", "NOT_HUMAN", 1), ("PE", "HUMAN", 1), ("PE", "NOT_HUMAN", 1),
    ]
    assert reports.fact_version_diff(first, second).count() == 0
    missing = reports.fact_version_diff(first, second.where("conversation_id is not null"))
    assert rows(missing, "conversation_id", "v1_rows", "v2_rows") == [(None, 2, 0)]


def test_post_call_rows_without_a_contact_are_orphans(spark):
    sources = b.sources(spark, segs=[{"conversation_id": "c1"}])
    calls = [{"conversation_id": "c1"}, {"conversation_id": "lost"}, {"conversation_id": None}]
    fact = contacts.contact_fact(sources, CFG, "v2")
    assert rows(reports.post_call_orphans(b.post_call(spark, *calls), fact, CFG), "conversation_id", "agents") == [("lost", 1)]


def test_language_of_the_airline_helpcenter_needs_its_exact_name(spark):
    segs = b.segments(spark, {"queue_name": "AIRLINE_HELPCENTER"}, {"queue_name": "AIRLINE-HELPCENTER"})
    profile = reports.queue_profile(segs, CFG)
    assert rows(profile, "queue_name", "idioma") == [("AIRLINE-HELPCENTER", "S/I"), ("AIRLINE_HELPCENTER", "PT")]


def test_repeated_bot_rows_of_one_id_all_stay_in_the_first_build(spark):
    bot = {"conversation_id": "c1", "channel_type": "voice", "is_voicebot": 1, "is_has_queue": 0}
    sources = b.sources(spark, segs=[{"conversation_id": "c1"}], bots=[bot] * 50)
    for version, expected in (("v1", 50), ("v2", 1)):
        assert contacts.contact_fact(sources, CFG, version).count() == expected


def test_contact_list_has_the_rows_of_the_fact(spark):
    segs = [
        {"conversation_id": "c1", "queue_name": "Q9", "talk_time_second": 5},
        {"conversation_id": "c1", "queue_name": "Q1", "talk_time_second": 50},
        {"conversation_id": None, "queue_name": "Q1"},
    ]
    bot_rows = [{"conversation_id": "c1"}, {"conversation_id": "b1"}, {"conversation_id": "b1"}]
    sources = b.sources(spark, segs=segs, bots=bot_rows, tickets=[{}], calls=[{"conversation_id": "c1"}], dims=[{}, {"Subcanal": "y"}], countries=[{}])
    for version in ("v1", "v2"):
        listed = contacts.contact_list(sources, CFG, version)
        fact = contacts.contact_fact(sources, CFG, version)
        assert rows(listed, *listed.columns) == rows(fact, *listed.columns), version
        assert "collect_list" not in listed._jdf.queryExecution().executedPlan().toString()


def test_bot_recontact_rate(spark):
    hour, week = dt.timedelta(hours=1), dt.timedelta(days=7)
    sessions = b.bot_sessions(
        spark,
        *[
            {"customer_id": customer, "conversation_id": conversation, "conversation_start_datetime": at, "is_voicebot": 1, "is_has_queue": queue}
            for customer, conversation, at, queue in [
                (1, "a", NOON, 0),  # followed by "b", exactly a week later
                (1, "a", NOON + hour, 0),
                (1, "b", NOON + week, 0),  # not followed
                (2, "c", NOON, 0),  # a second too early for "d"
                (2, "d", NOON + week + dt.timedelta(seconds=1), 1),
                (3, "e", NOON, None),  # at the same time as "f": only "g" follows them
                (3, "f", NOON, 0),
                (3, "g", NOON + hour, 0),
                (None, "h", NOON, 0),
            ]
        ],
    )
    out = bots.recontact_rate(sessions, CFG)
    month = dt.date(2024, 1, 1)
    assert rows(out, "month", "contained", "contacts", "followed", "followed_share") == [
        (month, False, 2, 1, 0.5),
        (month, True, 5, 2, 0.4),
    ]


def test_ticket_backlog_daily(spark):
    day = dt.timedelta(days=1)
    records = b.claims(
        spark,
        {"ticket_id": "1", "created_dt": NOON, "solved_dt": NOON + 2 * day, "agent_group_name": "G"},
        {"ticket_id": "1", "created_dt": NOON, "solved_dt": NOON + 2 * day, "agent_group_name": "G"},
        {"ticket_id": "2", "created_dt": NOON - 20 * day, "solved_dt": None, "agent_group_name": "H"},
        {"ticket_id": "2", "created_dt": NOON, "solved_dt": NOON + day, "agent_group_name": "G"},
        {"ticket_id": "3", "created_dt": NOON, "solved_dt": NOON, "agent_group_name": "G"},
        {"ticket_id": "4", "created_dt": dt.datetime(2024, 1, 23), "solved_dt": NOON, "agent_group_name": None},
        {"ticket_id": "4", "created_dt": dt.datetime(2024, 1, 23), "solved_dt": None, "agent_group_name": None},
    )
    out = claims.ticket_backlog_daily(records, CFG)
    found = sorted(rows(out, "day", "agent_group_name", "open_tickets", "avg_age_days"), key=str)
    old = [(dt.date(2024, 1, 1) + i * day, "G", 1, 11.0 + i) for i in range(9)]  # ticket 2, opened 2023-12-21
    assert found == sorted(
        [
            *old,
            (dt.date(2024, 1, 10), "G", 2, 10.0),
            (dt.date(2024, 1, 11), "G", 1, 1.0),
            (dt.date(2024, 1, 23), None, 1, 0.0),
            (dt.date(2024, 1, 24), None, 1, 1.0),
        ],
        key=str,
    )


def test_longest_queue_gives_the_reporting_market_of_stored_contacts(spark):
    legs = segments.agent_segments(
        b.segments(
            spark,
            {"conversation_id": "c1", "queue_name": "Q2", "talk_time_second": 5},
            {"conversation_id": "c1", "queue_name": "Q1", "talk_time_second": 9},
            {"conversation_id": "c2", "queue_name": "Q1"},
            {"conversation_id": None, "queue_name": "Q1"},
        ),
        CFG,
    )
    markets = bots.conversation_market(b.bot_sessions(spark, {"conversation_id": "c2", "market_code": ""}))
    stored = contacts.longest_queues(legs, markets)
    out = contacts.backfill_market(contacts.with_reporting_market(stored, b.skill_country(spark, {}), CFG))
    assert rows(out, "conversation_id", "skill_name", "market_code", "mercado") == [
        ("c1", "Q1", "CL", "CL"),
        ("c2", "Q1", "", "SSC"),
    ]


def test_the_latest_ticket_record_is_the_same_in_a_session_with_daylight_saving(spark):
    """02:30 doesn't exist on that day in New York; as a zoned time it would come after 03:10."""
    day = dt.datetime(2024, 3, 10)
    records = [("old", day.replace(hour=2, minute=30)), ("new", day.replace(hour=3, minute=10))]
    rows = [{"agent_group_name": group, "created_dt": created, "solved_dt": None} for group, created in records]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = claims.ticket_backlog_daily(b.claims(spark, *rows), replace(CFG, as_of=dt.date(2024, 3, 11))).collect()
            assert [r.agent_group_name for r in found] == ["new"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_journey_ends_after_more_than_a_quiet_week(spark):
    week = dt.timedelta(days=7)
    times = {"a": NOON - 2 * week, "b": NOON - week, "c": NOON + dt.timedelta(seconds=1)}
    contacts_made = bots.customer_contacts(b.bot_sessions(spark, *[{"conversation_id": c, "conversation_start_datetime": t} for c, t in times.items()]), CFG)
    legs = segments.agent_segments(b.segments(spark, {"conversation_id": "b"}, {"conversation_id": "b", "talk_time_second": 5}), CFG)
    calls = b.post_call(spark, *[{"conversation_id": c, "first_category": f} for c, f in (("a", "Z"), ("b", "A"), ("b", None), ("b", "Z"))])
    found = journeys.customer_journeys(contacts_made, legs, calls, replace(CFG, start=dt.date(2023, 1, 1)))
    # The first contact lies before the history window, so the week counts from the second.
    expected = [(times["b"], times["b"], 1, 1, 105, ["A", "Z"]), (times["c"], times["c"], 1, 0, 0, [])]
    assert sorted(tuple(r)[1:] for r in found.collect()) == expected
