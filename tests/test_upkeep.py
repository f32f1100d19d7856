"""Merging reprocessed readings, retrying weather lookups, accounting for readings, loading from data with gaps."""

import pytest

from aerostar import queries as Q
from aerostar.plans import fine_job
from aerostar.sources.store import TableStore


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


def test_incomplete_rows_are_set_aside(spark, sf0001, scratch):
    facts = Q.fine_weather_clean_load(spark, sf0001, scratch)
    assert facts.count() == Q.resolved_facts(spark, sf0001).count()
    assert facts.where("(quarantined is null) = (Particle_type <=> 'fine')").isEmpty()
    assert facts.where("not quarantined and id_estatic is null").isEmpty()
    aside = TableStore(spark, scratch).read("quarantine")
    assert 0 < aside.count() == facts.where("quarantined").count() < facts.where("Particle_type = 'fine'").count()
    _, fine, answers = Q._fine_input(spark, sf0001)
    with pytest.raises(fine_job.JobRefused):
        fine_job.load_complete_rows(fine, answers.limit(0), facts, TableStore(spark, f"{scratch}/refused"))
    assert TableStore(spark, f"{scratch}/refused").read("quarantine") is None
