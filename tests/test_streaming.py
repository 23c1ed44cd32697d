"""Streaming jobs: restart without loss or double counting, late and
out-of-order arrival."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.operators.circulation import DECODE_OPTIONAL, DECODE_REQUIRED, decode_transaction_log
from shelfmark.streaming.checkout_counts import checkout_counts, stream_checkout_counts
from shelfmark.streaming.checkout_decode import stream_checkout_decode
from shelfmark.streaming.hold_status import hold_changes, hold_events, hold_status, stream_hold_status
from tests.builders import frame, tables, ts


def _headers(ids_dates):
    return [{"transaction_id": i, "transaction_type_id": k, "organization_id": 20 + i % 2, "staff_id": 1,
             "transaction_date": ts(2024, 5, 1), "tran_client_date": c} for i, k, c in ids_dates]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_survive_a_restart_and_take_late_events(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    first = _headers([(1, 6001, ts(2024, 4, 1, 9)), (2, 6001, ts(2024, 4, 1, 10)), (3, 6002, ts(2024, 4, 1))])
    late = _headers([(4, 6001, ts(2024, 4, 1, 11)), (5, 6001, None), (6, 6001, ts(2024, 4, 2))])
    frame(spark, "transaction_headers", first).write.mode("append").parquet(landing)
    stream_checkout_counts(spark, landing, ckpt, out)
    # More files land, including an offline event for a day already counted.
    frame(spark, "transaction_headers", late).write.mode("append").parquet(landing)
    got = stream_checkout_counts(spark, landing, ckpt, out)
    batch = checkout_counts(tables(spark, transaction_headers=first + late).transaction_headers)
    assert _rows(got) == _rows(batch.select("organization_id", "day", F.col("checkouts").cast("bigint")))
    # Running again with nothing new changes nothing.
    assert _rows(stream_checkout_counts(spark, landing, ckpt, out)) == _rows(got)


def test_decode_stream_with_details_before_and_after_headers(spark, tmp_path):
    hl, dl = str(tmp_path / "h"), str(tmp_path / "d")
    ckpt, store = str(tmp_path / "ckpt"), str(tmp_path / "store")
    h1 = _headers([(1, 6001, ts(2024, 4, 1)), (2, 6001, ts(2024, 5, 1))])
    h2 = _headers([(3, 6001, None)])
    d_early = [{"transaction_id": 3, "transaction_sub_type_id": s, "num_value": v} for s, v in [(6, 7), (38, 8)]]
    d1 = [{"transaction_id": 1, "transaction_sub_type_id": s, "num_value": v} for s, v in [(6, 1), (38, 2), (7, 3)]]
    d_late = [{"transaction_id": 2, "transaction_sub_type_id": s, "num_value": v}
              for s, v in [(6, 4), (38, 5), (38, 5), (296, 9)]] + [
        {"transaction_id": 1, "transaction_sub_type_id": 60, "num_value": 11}]
    frame(spark, "transaction_headers", h1).write.mode("append").parquet(hl)
    frame(spark, "transaction_details", d_early + d1).write.mode("append").parquet(dl)
    stream_checkout_decode(spark, hl, dl, ckpt, store)
    frame(spark, "transaction_headers", h2).write.mode("append").parquet(hl)
    frame(spark, "transaction_details", d_late).write.mode("append").parquet(dl)
    got = stream_checkout_decode(spark, hl, dl, ckpt, store)
    t = tables(spark, transaction_headers=h1 + h2, transaction_details=d_early + d1 + d_late)
    want = decode_transaction_log(t, [6001], None, DECODE_REQUIRED, DECODE_OPTIONAL)
    assert _rows(got) == _rows(want)
    assert got.count() == 4


def test_hold_status_takes_events_in_any_order_and_survives_restarts(spark, tmp_path):
    hl, dl, ckpt, out = (str(tmp_path / name) for name in ("h", "d", "ckpt", "out"))
    headers = _headers([(1, 6005, ts(2024, 4, 1)), (2, 6006, ts(2024, 4, 9)), (3, 6010, ts(2024, 4, 3)), (4, 6001, ts(2024, 5, 1)),
                        (5, 6013, None), (6, 6008, ts(2024, 4, 2))])
    details = [{"transaction_id": t, "transaction_sub_type_id": 233, "num_value": h} for t, h in
               ((1, 70), (1, 70), (2, 70), (3, 70), (4, 70), (5, 70), (6, 71), (3, 71), (6, None))]
    arrivals = [(headers[1:2], details[:1] + details[3:]), (headers[:1] + headers[2:], details[2:3]), ([], details[:3] + details[6:])]
    for h, d in arrivals:  # repeated details arrive with every part
        if h:
            frame(spark, "transaction_headers", h).write.mode("append").parquet(hl)
        frame(spark, "transaction_details", d).write.mode("append").parquet(dl)
        got = stream_hold_status(spark, hl, dl, ckpt, out)
    assert _rows(got) == [(70, 6006, ts(2024, 4, 9), ts(2024, 4, 1), 3), (71, 6010, ts(2024, 4, 3), None, 2)]
    t = tables(spark, transaction_headers=headers, transaction_details=details)
    assert _rows(got) == _rows(hold_status(hold_changes(hold_events(t.transaction_headers, t.transaction_details))))
