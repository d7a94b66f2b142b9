"""Jobs that store unique events leave those without copies where they were read."""

import pytest

from learnlens.plans import pipelines
from learnlens.sources.tables import read_table


@pytest.mark.parametrize("module, job, label", [(pipelines, "run_products", "learner-events")])
def test_single_events_are_not_moved(spark, sf0001, monkeypatch, module, job, label):
    stored, store = {}, module.store
    monkeypatch.setattr(module, "store", lambda df, name: store(stored.setdefault(name, df), name))
    assert getattr(module, job)(spark, sf0001).count()
    place = {r.mid: i for i, r in enumerate(read_table(spark, sf0001, "telemetry").select("mid").collect())}
    order = [place[r.mid] for r in stored[label].select("mid").collect()]
    assert sum(a > b for a, b in zip(order, order[1:])) < len(order) / 10
