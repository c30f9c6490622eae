import subprocess
import sys

from quarry.__main__ import jobs


def test_every_job_is_listed():
    names = set(jobs())
    for expected in ("top_mentioned_countries", "session_summaries", "flight_triplets", "impute_mean",
                     "stream_wind_direction_windows", "weather_kmeans_elbow", "decode_sensor_records"):
        assert expected in names
    assert "read_place_files" not in names


def test_run_writes_parquet(spark, sf001, scratch):
    out = f"{scratch}/top"
    env_cmd = [sys.executable, "-m", "quarry", "run", "top_mentioned_countries", sf001, "--out", out,
               "--master", "local[2]"]
    done = subprocess.run(env_cmd, capture_output=True, text=True, timeout=300,
                          env={**__import__("os").environ, "PYTHONPATH": "."})
    assert done.returncode == 0, done.stderr[-2000:]
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_unknown_job_is_refused():
    from quarry.__main__ import main
    assert main(["run", "no_such_job", "/nowhere"]) == 2
