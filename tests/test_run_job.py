"""Running jobs by name."""

import pytest

import run_job
from conftest import root
from habitcast.plans import products


def test_result_goes_to_the_output(spark, tmp_folder):
    from habitcast.sources.sinks import read_sink

    run_job.main(["top_products", root("sf0.001"), "--output", f"{tmp_folder}/top"])
    assert read_sink(spark, f"{tmp_folder}/top").exceptAll(products.top_products(spark, root("sf0.001"))).isEmpty()


def test_unknown_names_stop_the_run():
    assert {"recommend_products", "stream_first_seen_users", "erase_users"} <= set(run_job.all_jobs())
    for arguments in (["no_such_job", "x"], ["top_products", "x", "sinc=y"]):
        with pytest.raises(SystemExit):
            run_job.main(arguments)
