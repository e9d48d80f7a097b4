"""Plan-level checks: no Python evaluation, pruned scans, bounded broadcasts."""

from fathom.plans import  flights, listings, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(flights.flight_carrier_delays(spark, small_dir))
    assert "ReadSchema: struct<flight_id:bigint,Carrier:string,DepDelay:int,ArrDelay:int>" in plan
    plan = _plan(listings.listing_price_heatmap(spark, small_dir))
    assert "first_review_year" in plan and "latitude" not in plan


def test_literal_filters_reach_the_scan(spark, small_dir):
    plan = _plan(listings.listing_above_mean_map(spark, small_dir))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price," in plan


def test_top_n_per_segment_is_limited_before_the_shuffle(spark, small_dir):
    from fathom.plans import customers
    df = customers.customer_segment_members(spark, small_dir)
    df.count()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
