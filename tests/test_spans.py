"""Episodes and trips stay the same however a vehicle's rows are cut into pieces."""

from __future__ import annotations

import pytest

from fleetspark.operators import movement, spans, validation
from fleetspark.plans import jobs
from fleetspark.sources.tables import read_raw_batch
from fleetspark.testing import collect, diff_rows


@pytest.fixture(scope="module")
def accepted(spark, medium_folder):
    rows = validation.accepted_events(read_raw_batch(spark, medium_folder)).persist()
    yield rows
    rows.unpersist()


@pytest.mark.parametrize("piece_rows", [7, 900])
@pytest.mark.parametrize("operator", ["alarm_episodes", "vehicle_trips"])
def test_cut_vehicles_have_the_same_spans(accepted, operator, piece_rows):
    rows = movement.enrich_events(accepted) if operator == "vehicle_trips" else accepted
    whole, cut = (getattr(spans, operator)(rows, piece_rows=n) for n in (None, piece_rows))
    a, b = diff_rows(collect(cut), collect(whole))
    assert whole.count() > 50 and not a and not b, (a[:3], b[:3])


def test_open_episodes_are_the_alarms_of_the_fleet_state(spark, medium_folder):
    episodes = jobs.alarm_episodes(spark, medium_folder).where("ended_at IS NULL").select("vehicle_id", "alarm")
    state = jobs.fleet_state_batch(spark, medium_folder).selectExpr(
        "vehicle_id", "explode(filter(array(if(has_low_fuel_alarm, 'low_fuel', null), if(has_overspeed_alarm, 'overspeed', null)), a -> a IS NOT NULL)) AS alarm"
    )
    assert sorted(collect(episodes)) == sorted(collect(state))
