"""Event reports on hand-made tables, including the join-then-aggregate balance."""

from decimal import Decimal

from marquee.operators import reports as rp


def tables(spark):
    """Made-up event tables for the test."""
    shows = spark.createDataFrame(
        [(38, "S38", "2024-05-01 20:00:00", Decimal("173.14"), 1, 7), (39, "S39", "2024-06-01 20:00:00", None, 2, 8),
         (40, "S40", "2025-01-01 20:00:00", Decimal("10.00"), 3, 9)],
        "show_id long, name string, starts_at string, price decimal(10,2), venue_id long, activity_id long"
    ).selectExpr("show_id", "name", "CAST(starts_at AS TIMESTAMP_NTZ) AS starts_at", "price", "venue_id",
                 "activity_id")
    venues = spark.createDataFrame([(1, 2, "1 Calle X", Decimal("698.88")), (2, 5, "1 CALLE X", None),
                                    (3, 5, "Plaza", Decimal("1.00"))],
                                   "venue_id long, capacity int, address string, rent decimal(10,2)")
    bookings = spark.createDataFrame([(7, 1, Decimal("335027.27")), (7, 2, Decimal("335027.28")),
                                      (7, 3, Decimal("335027.28")), (8, 1, None)],
                                     "activity_id long, artist_id long, fee decimal(10,2)")
    pairs = spark.createDataFrame([(38, 100), (38, 101), (39, 100)], "show_id long, attendee_id long")
    return pairs, shows, venues, bookings


def test_balance_aggregates_each_side_once(spark):
    pairs, shows, venues, bookings = tables(spark)
    got = {r.show_id: r for r in rp.show_balance(pairs, shows, venues, bookings).collect()}
    s38 = got[38]
    assert (s38.artist_cost, s38.revenue, s38.balance) == (Decimal("1005081.83"), Decimal("346.28"),
                                                           Decimal("-1005434.43"))
    assert got[39].balance is None and got[39].revenue == Decimal("0.00")
    assert got[40].artist_cost == Decimal("0.00") and got[40].balance == Decimal("-1.00")


def test_balance_as_written_multiplies_sides(spark):
    pairs, shows, venues, bookings = tables(spark)
    s38 = {r.show_id: r for r in rp.show_balance_as_written(pairs, shows, venues, bookings).collect()}[38]
    assert (s38.artist_cost, s38.revenue, s38.balance) == (Decimal("2010163.66"), Decimal("1038.84"),
                                                           Decimal("-2009823.70"))


def test_addresses_exact_or_collated(spark):
    _, shows, venues, _ = tables(spark)
    exact = sorted(tuple(r) for r in rp.shows_by_address(shows, venues).collect())
    assert exact == [("1 CALLE X", 1), ("1 Calle X", 1), ("Plaza", 1)]
    merged = sorted((r.address.lower(), r.shows) for r in rp.shows_by_address(shows, venues, "UNICODE_CI_AI").collect())
    assert merged == [("1 calle x", 2), ("plaza", 1)]


def test_sold_out_and_revenue(spark):
    pairs, shows, venues, _ = tables(spark)
    assert [r.show_id for r in rp.sold_out_shows(pairs, shows, venues).collect()] == [38]
    revenue = {r.show_id: r.revenue for r in rp.ticket_revenue(pairs, shows).collect()}
    assert revenue == {38: Decimal("346.28"), 39: None}
    assert [r.show_id for r in rp.shows_without_attendees(pairs, shows).collect()] == [40]
