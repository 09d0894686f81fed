"""Compare every job that has reference SQL with the result of that SQL in DuckDB."""

from collections.abc import Iterator
from importlib import import_module
from importlib.util import find_spec
from inspect import signature

from clickloom.cli import all_jobs
from clickloom.plans import inputs_sql
from tests.support import (
    Case,
    assert_same_rows,
    describe_schema,
    parametrize_cases,
    run_sql,
)


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def test_every_reference_query_has_matching_job():
    jobs = [job for job in all_jobs().values() if get_reference_sql(job)]
    for module in {job.__module__ for job in jobs}:
        names = vars(import_module(f"{module}_sql")).keys() - vars(inputs_sql).keys()
        query_names = {name.lower() for name in names if not name.startswith("_")}
        assert query_names == {job.__name__ for job in jobs if job.__module__ == module}


def generate_cases(job) -> Iterator[Case]:
    yield from (Case(job, dataset) for dataset in ("sample", "odd", "empty"))
    yield Case(job, "odd", "cramped")
    if "rule" in signature(job).parameters:
        yield from (Case(job, dataset) for dataset in ("bare_clicks", "no_train"))


@parametrize_cases(
    case
    for job in all_jobs().values()
    if get_reference_sql(job)
    for case in generate_cases(job)
)
def test_job_matches_reference_sql(case, data_dir, outcome):
    expected = run_sql(get_reference_sql(case.job), data_dir)
    assert describe_schema(outcome) == describe_schema(expected)
    assert_same_rows(outcome, expected)
