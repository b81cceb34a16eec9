"""Links between days above a limit do not multiply where sites lie densely."""

import datetime as dt

from aeroframe.operators.episodes import _links


def test_sites_that_all_touch_need_one_link_each(spark):
    day = dt.date(2024, 1, 1)
    days = spark.createDataFrame([("no2", s, day, day) for s in range(40)], "pollutant string, site_id bigint, day date, run date")
    near = spark.createDataFrame([(a, b) for a in range(40) for b in range(40) if a != b], "site_id bigint, neighbour_id bigint")
    assert _links(days, near).count() == 2 * 39
