"""Recording round trips: write then read, replay requests, replay blocks.

Recordings and metadata here are made up for the test.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from voxframe.operators import recordings as R
from voxframe.sinks.recordings import write_recordings

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FILES = "path string, modification_time timestamp, length bigint, content binary"


def meta(session, ch, seq=7):
    return json.dumps({"vgwSessionId": session, "callSequenceNumber": seq, "isCustomerSpeechData": ch == 1,
                       "vgwVoiceChannelNumber": ch, "callerPhoneNumber": "c", "agentPhoneNumber": "a",
                       "ciscoGuid": "g"}).encode()


def files_df(spark, items):
    return spark.createDataFrame([(f"/rec/{n}", T0, len(c), c) for n, c in items], FILES)


def test_read_replayable_and_replay(spark):
    sid = "a-b-c"
    items = [(f"{sid}-1-metadata.json", meta(sid, 1)), (f"{sid}-1-mulaw.bin", b"\x01" * 25),
             (f"{sid}-2-metadata.json", meta(sid, 2)), (f"{sid}-2-mulaw.bin", b""),
             (f"{sid}.process-mulaw", b""),
             ("x-y-1-metadata.json", b'{"vgwSessionId": "x-y", "callSeq'), ("x-y-1-mulaw.bin", b"\x02"),
             ("x-y-2-mulaw.bin", b"\x02"), ("x-y.process-mulaw", b"note"),
             ("gone.process-mulaw", b"")]
    files = files_df(spark, items)
    legs = {(r.session_id, r.channel): r for r in R.read_recordings(files).collect()}
    assert set(legs) == {(sid, 1), (sid, 2)}
    assert legs[(sid, 1)].call_seq == 7 and bytes(legs[(sid, 1)].speech) == b"\x01" * 25
    req = {r.session_id: (r.accepted, list(r.missing)) for r in R.replayable_calls(files).collect()}
    assert req[sid] == (True, [])
    assert req["x-y"] == (False, ["x-y-2-metadata.json"])
    assert req["gone"][1] == ["gone-1-metadata.json", "gone-1-mulaw.bin", "gone-2-metadata.json", "gone-2-mulaw.bin"]
    pk = sorted(R.replay_packets(files, block=10).collect(), key=lambda r: (r.channel, r.end_of_call, r.fragment_no))
    one = [r for r in pk if r.channel == 1]
    assert [(r.fragment_no, r.bytes_so_far, r.end_of_call) for r in one] == [(1, 10, False), (2, 20, False), (3, 25, False), (3, 25, True)]
    assert b"".join(bytes(r.speech) for r in one) == b"\x01" * 25
    two = [r for r in pk if r.channel == 2]
    assert [(r.fragment_no, r.bytes_so_far, r.end_of_call) for r in two] == [(0, 0, True)]


def test_write_then_read_round_trip(spark, scratch_dir):
    rec = spark.createDataFrame(
        [("s-1#1", 1, True, "c", None, "g", 3, b"\x05" * 40), ("s-1#1", 2, False, "c", "a", None, 3, b"\x06" * 7)],
        "call_id string, channel int, is_customer boolean, caller_number string, agent_number string, "
        "call_guid string, call_seq bigint, speech binary",
    )
    listing = write_recordings(rec, f"{scratch_dir}/files")
    assert {r.file_name: r.length for r in listing.collect()}["s-1#1-1-mulaw.bin"] == 40
    back = spark.read.format("binaryFile").load(f"{scratch_dir}/files").select("path", "content")
    legs = {(r.session_id, r.channel): r for r in R.read_recordings(back).collect()}
    assert bytes(legs[("s-1#1", 1)].speech) == b"\x05" * 40
    assert legs[("s-1#1", 2)].call_guid == "" and legs[("s-1#1", 2)].agent_number == "a"
    pq = write_recordings(rec, f"{scratch_dir}/table", layout="parquet")
    assert pq.count() == 4
    assert spark.read.parquet(f"{scratch_dir}/table").filter(F.col("file_name").endswith(".bin")).count() == 2


def test_record_calls_streams_every_leg_whole(spark, data_dir, scratch_dir):
    import os

    from voxframe.operators.recordings import read_recordings
    from voxframe.plans import recordings as P
    from voxframe.sinks.recordings import read_written_recordings

    folder = os.path.join(data_dir, "sf0.01")
    assembled = {(r.call_id, r.channel): r for r in P.assemble_recordings(spark, folder).collect()}
    out = os.path.join(scratch_dir, "recorded")
    got = {(r.call_id, r.channel): r.n_bytes for r in P.record_calls(spark, folder, out=out).collect()}
    assert got == {k: r.n_bytes for k, r in assembled.items()}
    back = {(r.session_id, r.channel): r for r in read_recordings(read_written_recordings(spark, out)).collect()}
    assert set(back) == set(assembled)
    for key, r in assembled.items():
        assert bytes(back[key].speech) == bytes(r.speech)
        assert (back[key].is_customer, back[key].call_seq) == (r.is_customer, r.call_seq)


def test_every_leg_of_a_call_has_its_own_recording(spark):
    at = [T0 + dt.timedelta(seconds=i) for i in range(3)]
    call_legs = spark.createDataFrame(
        [(30, "s#1", at[2]), (10, "s#1", at[0]), (20, "s#1", at[1])], "conn_id bigint, call_id string, first_speech_at timestamp"
    )
    packets = spark.createDataFrame(
        [("s#1", 1, 10, 1, b"a1", False), ("s#1", 2, 20, 2, b"b2", False), ("s#1", 2, 20, 1, b"b1", False),
         ("s#1", 2, 30, 1, b"c1", False), ("s#1", 2, 30, 1, b"", True)],
        "call_id string, channel int, conn_id bigint, fragment_no bigint, speech binary, end_of_call boolean",
    ).selectExpr("*", "conn_id = 30 as is_customer", "'c' as caller_number", "'a' as agent_number", "'g' as call_guid")
    numbers = spark.createDataFrame([("s#1", 4)], "call_id string, call_seq bigint")
    got = {r.channel: (bytes(r.speech), r.is_customer, r.call_seq) for r in R.assemble_recordings(packets, call_legs, numbers).collect()}
    assert got == {1: (b"a1", False, 4), 2: (b"b1b2", False, 4), 3: (b"c1", True, 4)}


def test_second_replay_run_adds_nothing_and_speech_is_kept(spark, data_dir, scratch_dir):
    import os

    from voxframe.plans import recordings as P

    folder = os.path.join(data_dir, "sf0.001")
    first = P.replay_recordings(spark, folder, out=scratch_dir).count()
    rejected = spark.read.parquet(f"{scratch_dir}/rejected").count()
    assert P.replay_recordings(spark, folder, out=scratch_dir).count() == first
    assert spark.read.parquet(f"{scratch_dir}/rejected").count() == rejected
    stored = spark.read.parquet(f"{scratch_dir}/packets").filter("source = 'replay'")
    want = P.replay_packets(spark, folder).agg(F.sum(F.octet_length("speech"))).first()[0]
    assert want > 0 and stored.agg(F.sum(F.octet_length("speech"))).first()[0] == want
