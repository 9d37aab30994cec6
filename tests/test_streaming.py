"""Streaming jobs over two arrivals with a restart in between, checked by brute force."""

import datetime as dt

import pytest

from querela.operators import versions
from querela.operators.versions import Versions
from querela.plans import reports
from querela.schema import COMPLAINT_COLUMNS
from querela.streaming import intake
from tests.helpers import bag, complaints


def _records(spark):
    # Made-up records: copies re-sent in the second arrival, a late one, and
    # several records of one case on one day.
    base = dt.datetime(2024, 3, 1, 9, 0)
    recs = []
    for i in range(12):
        recs.append({"protocol": f"C{i % 5}", "company": "A" if i % 3 else None, "opened_at": "2024-02-20",
                     "answered": "S" if i % 2 else "N", "response_days": str(i % 4),
                     "loaded_at": base + dt.timedelta(days=i // 4, hours=i)})
    recs.append({"protocol": "OLD", "company": "B", "opened_at": "01/01/2023", "loaded_at": base})
    recs += [dict(r, loaded_at=r["loaded_at"] + dt.timedelta(days=30)) for r in recs[:3]]
    return complaints(spark, recs)


def test_streams_match_batch_results_across_a_restart(spark, workdir):
    rows = _records(spark)
    source = f"{workdir}/in"
    half = 8
    rows.where(f"src_order <= {half}").write.parquet(f"{source}/p1")
    silver, seen, ckpt = f"{workdir}/silver", f"{workdir}/seen", f"{workdir}/ck-dedup"
    score, ckpt2 = f"{workdir}/score", f"{workdir}/ck-score"
    daily, ckpt3 = f"{workdir}/daily", f"{workdir}/ck-daily"

    def run_all():
        intake.dedup_to_silver(spark, source + "/*", silver, seen, ckpt)
        intake.scorecard_to_table(spark, source + "/*", score, ckpt2)
        intake.daily_intake_to_table(spark, source + "/*", daily, ckpt3)

    run_all()
    rows.where(f"src_order > {half}").write.parquet(f"{source}/p2")
    run_all()

    deduped = intake.read_batched(spark, silver, COMPLAINT_COLUMNS)
    content = [c for c in COMPLAINT_COLUMNS if c not in ("src_order", "loaded_at", "source_file")]
    firsts = {}
    for r in sorted(rows.collect(), key=lambda r: r["src_order"]):
        firsts.setdefault(tuple(r[c] for c in content), r)
    assert bag(deduped.collect()) == bag(firsts.values())

    expected_score = (reports.with_opening(rows).groupBy("company", "opened_year", "opened_month")
                      .agg(*reports.scorecard_measures()).collect())
    assert bag(intake.latest_scorecard(spark, score).collect()) == bag(expected_score)

    per_day = {}
    for r in rows.collect():
        day = r["loaded_at"].replace(hour=0, minute=0, second=0, microsecond=0)
        late = r["opened_at"] == "01/01/2023"
        rec = per_day.setdefault(day, [0, set(), 0])
        rec[0] += 1
        rec[1].add(r["protocol"])
        rec[2] += int(late)
    expected_daily = [(d, n, len(p), late) for d, (n, p, late) in per_day.items()]
    assert bag(intake.daily_intake(spark, daily).collect()) == bag(expected_daily)


@pytest.mark.parametrize("stop", ["while writing", "before Spark's commit"])
@pytest.mark.parametrize("job", ["dedup", "scorecard", "daily"])
def test_stopped_batches_are_made_up_for(spark, workdir, monkeypatch, job, stop):
    rows = _records(spark)
    source, out, checkpoint = f"{workdir}/in", f"{workdir}/out", f"{workdir}/checkpoint"
    run = {"dedup": lambda: intake.dedup_to_silver(spark, source + "/*", out, f"{checkpoint}-seen", checkpoint),
           "scorecard": lambda: intake.scorecard_to_table(spark, source + "/*", out, checkpoint),
           "daily": lambda: intake.daily_intake_to_table(spark, source + "/*", out, checkpoint)}[job]
    read = {"dedup": lambda: intake.read_batched(spark, out, COMPLAINT_COLUMNS),
            "scorecard": lambda: intake.latest_scorecard(spark, out), "daily": lambda: intake.daily_intake(spark, out)}[job]
    record = Versions.record

    def stopping(self, number, folder):
        if stop != "while writing":
            record(self, number, folder)
        if self.root == out:
            raise RuntimeError("stopped")

    for part, where in enumerate(("src_order <= 8", "src_order > 8")):
        rows.where(where).write.parquet(f"{source}/p{part}")
        with monkeypatch.context() as patch:
            patch.setattr(Versions, "record", stopping)
            with pytest.raises(Exception, match="stopped"):
                run()
        run()
    got = bag(read().collect())
    source, out, checkpoint = f"{workdir}/whole/in", f"{workdir}/whole/out", f"{workdir}/whole/checkpoint"
    rows.write.parquet(f"{source}/p")
    run()
    assert got == bag(read().collect())


def test_fingerprints_of_many_batches_are_kept_in_few_folders(spark, workdir, monkeypatch):
    monkeypatch.setattr(versions, "FAN_IN", 2)
    rows = _records(spark)
    for k in range(5):  # each arrival repeats the last record of the one before
        rows.where(f"src_order between {2 * k + 1} and {2 * k + 3}").coalesce(1).write.parquet(f"{workdir}/in/p{k}")
        intake.dedup_to_silver(spark, f"{workdir}/in/*", f"{workdir}/silver", f"{workdir}/seen", f"{workdir}/checkpoint")
    kept = intake.read_batched(spark, f"{workdir}/silver", ["src_order"]).collect()
    assert sorted(r["src_order"] for r in kept) == list(range(1, 12))
    seen = Versions(spark, f"{workdir}/seen")
    assert len(seen.folders()) == 5 and len(set(seen.folders().values())) == 2
    assert seen.read(intake.SEEN_SCHEMA).count() == 11
