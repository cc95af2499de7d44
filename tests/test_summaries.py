"""Numbering and summaries on made-up detail, checked against plain Python."""

import datetime as dt
import random

from rollcall.operators.summaries import order_outputs, session_roster, session_summary, top_attenders

DETAIL = ("team_id bigint, name string, session_name string, session_date date, "
          "session_day_of_week string, attended bigint")


def made_up_detail(seed=7):
    rnd = random.Random(seed)
    rows = []
    for team, members in ((1, 40), (2, 3)):
        for _ in range(members * 12):
            d = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(20))
            rows.append((team, f"m{rnd.randrange(members)}", rnd.choice(["Swim", "Run", "swim", "Ride ☕"]), d,
                         d.strftime("%A"), rnd.choice([0, 1, 1, 2])))
    rows += rows[:5]  # repeated rows count as rows
    return rows


def test_positions_follow_the_output_order(spark):
    rows = made_up_detail()
    got = order_outputs(spark.createDataFrame(rows, DETAIL)).collect()
    for team in (1, 2):
        mine = sorted((r.position, r.session_date, r.session_name.encode(), r.name.encode())
                      for r in got if r.team_id == team)
        assert [p for p, *_ in mine] == list(range(1, sum(1 for r in rows if r[0] == team) + 1))
        keys = [tuple(k) for _, *k in mine]
        assert keys == sorted(keys)


def test_summary_total_equals_detail_total(spark):
    rows = made_up_detail(3)
    summary = session_summary(spark.createDataFrame(rows, DETAIL)).collect()
    assert sum(r.attended for r in summary) == sum(r[5] for r in rows)


def test_roster_and_top_attenders(spark):
    rows = made_up_detail(5)
    df = spark.createDataFrame(rows, DETAIL)
    roster = {(r.team_id, r.session_name, r.session_date): (r.names, r.attendees) for r in session_roster(df).collect()}
    want = {}
    for t, n, s, d, _, a in rows:
        if a == 1:
            want.setdefault((t, s, d), set()).add(n)
    assert roster == {k: (sorted(v, key=str.encode), len(v)) for k, v in want.items()}
    totals = {}
    for t, n, *_, a in rows:
        totals[(t, n)] = totals.get((t, n), 0) + a
    top = {(r.team_id, r.rank): (r.name, r.total) for r in top_attenders(df, 2).collect()}
    for team in (1, 2):
        ranked = sorted(((-v, n.encode(), n, v) for (t, n), v in totals.items() if t == team))[:2]
        assert [top[(team, i + 1)] for i in range(len(ranked))] == [(n, v) for _, _, n, v in ranked]


def test_monthly_active_members(spark):
    from rollcall.operators.summaries import monthly_active_members
    rows = made_up_detail(11)
    got = {(r.team_id, r.year_month): (r.members_listed, r.members_attending, r.sessions, r.attended_total)
           for r in monthly_active_members(spark.createDataFrame(rows, DETAIL)).collect()}
    want = {}
    for t, n, s, d, _, a in rows:
        key = (t, d.strftime("%Y-%m"))
        listed, attending, sessions, total = want.setdefault(key, (set(), set(), set(), 0))
        listed.add(n)
        if a >= 1:
            attending.add(n)
        sessions.add((s, d))
        want[key] = (listed, attending, sessions, total + a)
    assert got == {k: (len(a), len(b), len(c), d) for k, (a, b, c, d) in want.items()}
