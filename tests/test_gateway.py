"""Gateway frames to legs, packets, calls and party numbers, on hand-built logs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from voxframe.operators import calls as C
from voxframe.operators import legs as L

T0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = "conn_id bigint, seq bigint, ts timestamp, kind string, text string, payload binary"


def at(s):
    return T0 + dt.timedelta(seconds=s)


def nat(s):
    """The same instant as Spark returns it: naive, in the UTC session time zone."""
    return at(s).replace(tzinfo=None)


def start(session, caller, uri, guid="G", tenant="t1", sip="S"):
    # Made-up start message for the test.
    meta = {"vgwSessionID": session, "vgwIsCaller": caller, "vgwParticipantURI": uri,
            "vgwTenantID": tenant, "vgwSIPCallID": sip, "vgwSIPToURI": "",
            "vgwSIPCustomInviteHeaders": {"Cisco-Guid": guid}}
    return json.dumps({"action": "start", "siprecMetadata": meta})


def leg(conn, t, frames):
    rows = []
    for i, (dt_s, kind, text, payload) in enumerate(frames):
        rows.append((conn, i, at(t + dt_s), kind, text, payload))
    return rows


def sample_frames():
    rows = []
    # Call A: customer leg 1 (speaks first), agent leg 2; a stop that changes nothing.
    rows += leg(1, 0, [(0, "open", None, None), (1, "binary", None, b"\x01\x02"),  # audio before start
                       (2, "text", "{bad json", None),
                       (3, "text", start("A", True, "sip:cust"), None),
                       (4, "binary", None, b"abc"), (5, "binary", None, b""),
                       (6, "text", start("A", True, "sip:other"), None),  # second start ignored
                       (7, "text", json.dumps({"action": "stop"}), None),
                       (8, "binary", None, b"de"),  # after stop: kept
                       (9, "close", None, None)])
    rows += leg(2, 1, [(0, "open", None, None), (1, "text", start("A", False, "sip:agent"), None),
                       (5, "binary", None, b"xyz"), (20, "close", None, None)])
    # Silent leg of call A: no speech, never a call member.
    rows += leg(3, 1, [(0, "open", None, None), (1, "text", start("A", True, "sip:silent"), None),
                       (30, "close", None, None)])
    # Session A reused after all legs closed: a new call.
    rows += leg(4, 100, [(0, "open", None, None), (1, "text", start("A", False, "sip:agent2"), None),
                         (2, "binary", None, b"q"), (3, "binary", None, b"rs")])  # never closes
    # Invalid starts only: wrong action spelling, no session, caller flag as text.
    rows += leg(5, 0, [(0, "open", None, None),
                       (1, "text", json.dumps({"action": "Start", "siprecMetadata": {"vgwSessionID": "B", "vgwIsCaller": True}}), None),
                       (2, "text", json.dumps({"action": "start", "siprecMetadata": {"vgwIsCaller": True}}), None),
                       (3, "text", json.dumps({"action": "start", "siprecMetadata": {"vgwSessionID": "B", "vgwIsCaller": "true"}}), None),
                       (4, "binary", None, b"zz"), (5, "close", None, None)])
    # A delivered-twice frame.
    rows.append(rows[4])
    return rows


def frames_df(spark):
    return spark.createDataFrame(sample_frames(), SCHEMA)


def test_parse_legs_rules(spark):
    legs = {r.conn_id: r for r in L.parse_legs(frames_df(spark)).collect()}
    assert set(legs) == {1, 2, 3, 4}
    one = legs[1]
    assert one.session_id == "A" and one.is_customer is True
    assert one.participant_uri == "sip:cust"  # first valid start wins
    assert one.started_at == nat(3) and one.opened_at == nat(0) and one.closed_at == nat(9)
    assert one.first_speech_at == nat(4)  # audio before the start does not count
    assert one.sip_to_uri is None  # empty strings become null
    assert legs[3].first_speech_at is None
    assert legs[4].closed_at is None


def test_speech_packets_and_counters(spark):
    frames = frames_df(spark)
    got = sorted((r.conn_id, r.seq, bytes(r.speech)) for r in L.speech_packets(frames).collect())
    assert got == [(1, 4, b"abc"), (1, 8, b"de"), (2, 2, b"xyz"), (4, 2, b"q"), (4, 3, b"rs")]
    counters = sorted((r.conn_id, r.seq, r.fragment_no, r.bytes_so_far) for r in L.running_counters(frames).collect())
    assert counters == [(1, 4, 1, 3), (1, 8, 2, 5), (2, 2, 1, 3), (4, 2, 1, 1), (4, 3, 2, 3)]


def test_calls_split_channels_and_completion(spark):
    frames = frames_df(spark)
    legs = L.parse_legs(frames)
    cl = {r.conn_id: r for r in C.call_legs(legs).collect()}
    assert set(cl) == {1, 2, 4}
    assert cl[1].call_id == cl[2].call_id == "A#1"
    assert cl[4].call_id == "A#2"
    assert (cl[1].channel, cl[2].channel, cl[4].channel) == (1, 2, 1)
    assert cl[1].call_start == cl[2].call_start == nat(4)
    calls = {r.call_id: r for r in C.complete_calls(frames, 2).collect()}
    assert calls["A#1"].call_end == nat(21) and calls["A#1"].n_legs == 2
    assert calls["A#1"].n_packets == 3 and calls["A#1"].n_bytes == 8
    assert calls["A#2"].call_end is None
    one = {r.call_id: r for r in C.complete_calls(frames, 1).collect()}
    assert one["A#1"].call_end == nat(9)
    seqs = {r.call_id: r.call_seq for r in C.number_calls(legs).collect()}
    assert seqs == {"A#1": 1, "A#2": 2}


def test_party_numbers_match_brute_force(spark):
    frames = frames_df(spark)
    legs = L.parse_legs(frames)
    cl = C.call_legs(legs).collect()
    got = {(r.conn_id, r.seq): (r.caller_number, r.agent_number) for r in C.attach_party_numbers(frames).collect()}
    pk = L.speech_packets(frames).collect()
    by_conn = {r.conn_id: r for r in cl}
    for p in pk:
        call = by_conn[p.conn_id].call_id
        want = []
        for cust in (True, False):
            cands = [r for r in cl if r.call_id == call and r.is_customer == cust and r.started_at <= p.ts
                     and (r.closed_at is None or r.closed_at >= p.ts)]
            best = max(cands, key=lambda r: (r.started_at, r.conn_id)) if cands else None
            want.append(best.participant_uri if best else None)
        assert got[(p.conn_id, p.seq)] == tuple(want)


def test_build_call_packets_end_rows(spark):
    pk = C.build_call_packets(frames_df(spark)).collect()
    ends = {r.conn_id: r for r in pk if r.end_of_call}
    assert set(ends) == {1, 2}  # leg 4 never closes, leg 3 is silent
    assert (ends[1].fragment_no, ends[1].bytes_so_far, bytes(ends[1].speech)) == (2, 5, b"")
    assert ends[1].ts == nat(9)
    assert sum(1 for r in pk if not r.end_of_call) == 5


def test_expire_and_invalid_report(spark):
    frames = frames_df(spark)
    stale = C.expire_stale_calls(frames, at(200), max_age=60).collect()
    assert [(r.conn_id, r.reason) for r in stale] == [(4, "expired")]
    assert stale[0].ts == nat(160)
    assert C.expire_stale_calls(frames, nat(200), max_age=0).count() == 0
    bad = [r.conn_id for r in L.invalid_start_connections(frames).collect()]
    assert bad == [5]


def many_leg_call_frames():
    """One session that never ends: a customer leg that never closes and 30 agent legs one after another.

    Legs span several hours, so the time-bucketed joins meet legs and pieces
    that cross bucket boundaries; packets also land before the first instant
    of the call (late delivery) and after its last.
    """
    rows = leg(100, 0, [(0, "open", None, None), (1, "text", start("H", True, "sip:stuck"), None),
                        (2, "binary", None, b"a"), (7300, "binary", None, b"b")])
    for k in range(30):
        t = 600 * k
        rows += leg(200 + k, t, [(0, "open", None, None), (1, "text", start("H", False, f"sip:agent-{k}"), None),
                                 (5, "binary", None, b"xy"), (400, "binary", None, b"z"), (590, "close", None, None)])
    # A late packet of the stuck leg, time-stamped before any start of the call.
    rows.append((100, 50, at(-30), "binary", None, b"late"))
    # A packet long after every agent left.
    rows.append((100, 51, at(40000), "binary", None, b"end"))
    return rows


def test_party_numbers_many_legs_match_brute_force(spark):
    frames = spark.createDataFrame(many_leg_call_frames(), SCHEMA)
    cl = C.call_legs(L.parse_legs(frames)).collect()
    assert len({r.call_id for r in cl}) == 1 and len(cl) == 31
    got = {(r.conn_id, r.seq): (r.caller_number, r.agent_number) for r in C.attach_party_numbers(frames).collect()}
    pk = L.speech_packets(frames).collect()
    assert len(got) == len(pk)
    for p in pk:
        want = []
        for cust in (True, False):
            cands = [r for r in cl if r.is_customer == cust and r.started_at <= p.ts
                     and (r.closed_at is None or r.closed_at >= p.ts)]
            best = max(cands, key=lambda r: (r.started_at, r.conn_id)) if cands else None
            want.append(best.participant_uri if best else None)
        assert got[(p.conn_id, p.seq)] == tuple(want), (p.conn_id, p.seq)


def test_reports_never_shuffle_audio(spark, data_dir):
    import os

    from voxframe.plans import gateway

    plan = gateway.running_counters(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "first(payload" not in plan
