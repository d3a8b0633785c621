"""Synthetic search queries from the top genres and the catalog's decades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Query templates: (text, emphasis, intent_type).  "{genre}" takes the
# lower-cased genre and "{decade}" the decade, e.g. "1990".
GENRE_TEMPLATES = [
    ("best {genre} movies", "rating", "genre_only"),
    ("top rated {genre} movies", "rating", "genre_only"),
    ("classic {genre} movies", "neutral", "genre_only"),
    ("popular {genre} movies", "popularity", "genre_only"),
]
DECADE_TEMPLATES = [
    ("best {genre} movies from the {decade}s", "rating", "genre_decade"),
    ("popular {genre} movies from the {decade}s", "popularity", "genre_decade"),
]
MOOD_TEMPLATES = [
    ("feel good {genre} movies", "neutral", "mood_feel_good"),
    ("dark {genre} movies", "neutral", "mood_dark"),
    ("family friendly {genre} movies", "neutral", "mood_family"),
]

QUERY_COLUMNS = "query_id BIGINT, query_text STRING, intent_type STRING, genre STRING, decade INT, emphasis STRING"


def _templates(rows):
    return F.array(*[F.struct(F.lit(t).alias("text"), F.lit(e).alias("emphasis"),
                              F.lit(i).alias("intent")) for t, e, i in rows])


def _query(qid, tpl, genre, dec):
    text = F.replace(tpl["text"], F.lit("{genre}"), F.lower(genre))
    if dec is not None:
        text = F.replace(text, F.lit("{decade}"), dec.cast("string"))
    return F.struct(qid.cast("bigint").alias("query_id"), text.alias("query_text"),
                    tpl["intent"].alias("intent_type"), genre.alias("genre"),
                    (dec if dec is not None else F.lit(None)).cast("int").alias("decade"),
                    tpl["emphasis"].alias("emphasis"))


def synthetic_queries(top: DataFrame, decades: DataFrame,
                      genre_templates=GENRE_TEMPLATES, decade_templates=DECADE_TEMPLATES,
                      mood_templates=MOOD_TEMPLATES) -> DataFrame:
    """Templated queries with stable ids, from ranked genres and decades.

    With G genres (rank order, g from 0), D ascending decades (d from 0) and
    template position t, ids are ``4g + t + 1`` for genre queries,
    ``4G + 2(gD + d) + t + 1`` for genre-by-decade queries and
    ``4G + 2GD + 3g + t + 1`` for mood queries (with the default template
    counts).  Both inputs are tiny, bounded summaries; they are folded into
    one row and the queries are generated from it, so no join is needed.
    """
    nt1, nt2, nt3 = len(genre_templates), len(decade_templates), len(mood_templates)
    parts = top.select(F.struct("genre_rank", "genre").alias("g"),
                       F.lit(None).cast("int").alias("d")).unionByName(
        decades.select(F.lit(None).cast("struct<genre_rank:int,genre:string>").alias("g"),
                       F.col("decade").cast("int").alias("d")))
    one = parts.agg(F.array_sort(F.collect_list("g")).alias("gs"),
                    F.array_sort(F.collect_list("d")).alias("ds"))
    G, D = F.size("gs"), F.size("ds")
    t1, t2, t3 = _templates(genre_templates), _templates(decade_templates), _templates(mood_templates)

    fam1 = F.flatten(F.transform("gs", lambda g, gi: F.transform(
        t1, lambda tpl, ti: _query(gi * nt1 + ti + 1, tpl, g["genre"], None))))
    fam2 = F.flatten(F.flatten(F.transform("gs", lambda g, gi: F.transform(
        "ds", lambda dv, di: F.transform(
            t2, lambda tpl, ti: _query(G * nt1 + nt2 * (gi * D + di) + ti + 1, tpl, g["genre"], dv))))))
    fam3 = F.flatten(F.transform("gs", lambda g, gi: F.transform(
        t3, lambda tpl, ti: _query(G * nt1 + nt2 * G * D + nt3 * gi + ti + 1, tpl, g["genre"], None))))
    return one.select(F.inline(F.concat(fam1, fam2, fam3)))
