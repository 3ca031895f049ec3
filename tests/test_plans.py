"""Plan checks: no Python outside page parsing, no Cartesian products, pruned scans."""

import pytest

from marquee.plans import documents, events, integrity, movies


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [events.sold_out_shows, events.show_balance, events.fees_by_activity_artist, events.repeat_attendees,
        movies.top_directors, movies.movie_urls, movies.actor_director_collaborations_nested,
        documents.most_versatile_actors, documents.top_casts_for_genre, integrity.check_unique,
        integrity.check_references, integrity.assign_attendee_ids]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_are_pruned_and_filters_pushed(spark, small_dir):
    text = plan_text(movies.movies_by_director(spark, small_dir))
    assert "ReadSchema: struct<line_no:bigint,director_name:string,movie_title:string,title_year:string>" in text
    text = plan_text(movies.movies_per_year(spark, small_dir))
    assert "ReadSchema: struct<movie_title:string,title_year:string>" in text
    docs = plan_text(documents.docs_in_decade(spark, small_dir))
    assert "ReadSchema: struct<year:int>" in docs
    shows = plan_text(movies.director_titles_raw(spark, small_dir))
    assert "PushedFilters: [IsNotNull(director_name), EqualTo(director_name," in shows
