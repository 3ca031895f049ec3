"""Every job with a SQL statement of its result matches DuckDB running that SQL."""

import pytest

from marquee.plans import documents, events, graph, integrity, movies, pages, streams
from tests.helpers import duck_tables, rows_of, sql_rows

CASES = [
    (events.run_attendance_admission, events.ATTENDANCE_ADMISSION_SQL),
    (events.run_attendance_cancellation, events.ATTENDANCE_CANCELLATION_SQL),
    (events.refresh_sold_out, events.REFRESH_SOLD_OUT_SQL),
    (events.sold_out_shows, events.SOLD_OUT_SHOWS_SQL),
    (events.fees_by_activity_artist, events.FEES_BY_ACTIVITY_ARTIST_SQL),
    (events.attendance_by_venue_show, events.ATTENDANCE_BY_VENUE_SHOW_SQL),
    (events.ticket_revenue, events.TICKET_REVENUE_SQL),
    (events.average_fee, events.AVERAGE_FEE_SQL),
    (events.shows_without_attendees, events.SHOWS_WITHOUT_ATTENDEES_SQL),
    (events.busy_artists, events.BUSY_ARTISTS_SQL),
    (events.attendance_by_activity, events.ATTENDANCE_BY_ACTIVITY_SQL),
    (events.shows_by_address, events.SHOWS_BY_ADDRESS_SQL),
    (events.repeat_attendees, events.REPEAT_ATTENDEES_SQL),
    (events.show_balance, events.SHOW_BALANCE_SQL),
    (events.show_balance_as_written, events.SHOW_BALANCE_AS_WRITTEN_SQL),
    (events.show_occupancy, events.SHOW_OCCUPANCY_SQL),
    (events.venue_rent_cover, events.VENUE_RENT_COVER_SQL),
    (events.artist_earnings_by_year, events.ARTIST_EARNINGS_BY_YEAR_SQL),
    (streams.attendance_admission_stream, events.ATTENDANCE_ADMISSION_SQL),
    (streams.request_rate_stream, streams.REQUEST_RATE_STREAM_SQL),
    (movies.movies_clean_load, movies.MOVIES_CLEAN_LOAD_SQL),
    (movies.movie_extract, movies.MOVIE_EXTRACT_SQL),
    (movies.budget_by_language_country, movies.BUDGET_BY_LANGUAGE_COUNTRY_SQL),
    (movies.infer_movie_schema, movies.INFER_MOVIE_SCHEMA_SQL),
    (movies.fill_missing_markers, movies.FILL_MISSING_MARKERS_SQL),
    (movies.top_directors_raw, movies.TOP_DIRECTORS_RAW_SQL),
    (movies.director_titles_raw, movies.DIRECTOR_TITLES_RAW_SQL),
    (movies.movie_row_count, movies.MOVIE_ROW_COUNT_SQL),
    (movies.distinct_colors, movies.DISTINCT_COLORS_SQL),
    (movies.search_titles, movies.SEARCH_TITLES_SQL),
    (movies.movies_by_director, movies.MOVIES_BY_DIRECTOR_SQL),
    (movies.movie_urls, movies.MOVIE_URLS_SQL),
    (movies.movie_preview, movies.MOVIE_PREVIEW_SQL),
    (movies.top_directors, movies.TOP_DIRECTORS_SQL),
    (movies.movies_per_year, movies.MOVIES_PER_YEAR_SQL),
    (movies.actor_director_collaborations, movies.ACTOR_DIRECTOR_COLLABORATIONS_SQL),
    (movies.frequent_collaborators, movies.FREQUENT_COLLABORATORS_SQL),
    (documents.find_by_title, documents.FIND_BY_TITLE_SQL),
    (documents.count_cast_with_and, documents.COUNT_CAST_WITH_AND_SQL),
    (documents.count_empty_arrays, documents.COUNT_EMPTY_ARRAYS_SQL),
    (documents.docs_append, documents.DOCS_APPEND_SQL),
    (documents.docs_delete_first, documents.DOCS_DELETE_FIRST_SQL),
    (documents.latest_year, documents.LATEST_YEAR_SQL),
    (documents.count_recent, documents.COUNT_RECENT_SQL),
    (documents.docs_in_decade, documents.DOCS_IN_DECADE_SQL),
    (documents.count_multi_genre, documents.COUNT_MULTI_GENRE_SQL),
    (documents.busiest_year, documents.BUSIEST_YEAR_SQL),
    (documents.quietest_year, documents.QUIETEST_YEAR_SQL),
    (documents.top_actors, documents.TOP_ACTORS_SQL),
    (documents.largest_casts, documents.LARGEST_CASTS_SQL),
    (documents.longest_careers, documents.LONGEST_CAREERS_SQL),
    (documents.top_year_genres, documents.TOP_YEAR_GENRES_SQL),
    (documents.most_versatile_actors, documents.MOST_VERSATILE_ACTORS_SQL),
    (documents.most_versatile_casts, documents.MOST_VERSATILE_CASTS_SQL),
    (documents.most_genres, documents.MOST_GENRES_SQL),
    (documents.top_years_for_genre, documents.TOP_YEARS_FOR_GENRE_SQL),
    (documents.top_actors_for_genre, documents.TOP_ACTORS_FOR_GENRE_SQL),
    (documents.top_casts_for_genre, documents.TOP_CASTS_FOR_GENRE_SQL),
    (documents.movie_docs_repair, documents.MOVIE_DOCS_REPAIR_SQL),
    (documents.docs_unwind_cast, documents.DOCS_UNWIND_CAST_SQL),
    (documents.docs_unwind_genres, documents.DOCS_UNWIND_GENRES_SQL),
    (integrity.check_columns, integrity.CHECK_COLUMNS_SQL),
    (integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
    (integrity.check_references, integrity.CHECK_REFERENCES_SQL),
    (integrity.check_contacts, integrity.CHECK_CONTACTS_SQL),
    (integrity.check_show_dates, integrity.CHECK_SHOW_DATES_SQL),
    (integrity.assign_attendee_ids, integrity.ASSIGN_ATTENDEE_IDS_SQL),
    (integrity.delete_venues_restrict, integrity.DELETE_VENUES_RESTRICT_SQL),
    (integrity.delete_attendees_cascade, integrity.DELETE_ATTENDEES_CASCADE_SQL),
    (integrity.rekey_activities, integrity.REKEY_ACTIVITIES_SQL),
    (graph.actor_graph_build, graph.ACTOR_GRAPH_BUILD_SQL),
    (graph.induced_subgraph, graph.INDUCED_SUBGRAPH_SQL),
    (graph.expand_paths, graph.EXPAND_PATHS_SQL),
    (graph.actor_collaborators, graph.ACTOR_COLLABORATORS_SQL),
    (graph.actor_distances, graph.ACTOR_DISTANCES_SQL),
    (graph.nodes_at_depth, graph.NODES_AT_DEPTH_SQL),
    (graph.ego_graph, graph.EGO_GRAPH_SQL),
    (graph.shortest_path, graph.SHORTEST_PATH_SQL),
    (graph.describe_paths, graph.DESCRIBE_PATHS_SQL),
    (pages.film_page_fields, pages.FILM_PAGE_FIELDS_SQL),
    (pages.gather_cast, pages.GATHER_CAST_SQL),
    (events.waitlist_promotion, events.WAITLIST_PROMOTION_SQL),
    (events.artist_day_clashes, events.ARTIST_DAY_CLASHES_SQL),
    (events.lineup_booking, events.LINEUP_BOOKING_SQL),
    (integrity.event_tables_cleanup, integrity.EVENT_TABLES_CLEANUP_SQL),
]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    got = rows_of(job(spark, tables_dir))
    expected = sql_rows(duck_tables(tables_dir), sql)
    assert got == expected
