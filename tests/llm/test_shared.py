from eventide.llm.shared import components, possibly_in, with_ends


def test_possibly_in_marks_every_key_and_few_others(spark):
    ids = spark.range(100_000).withColumnRenamed("id", "doc")
    keys = spark.range(0, 200_000, 10)
    marked = {r.doc for r in possibly_in(ids, "doc", keys).where("_marked").collect()}
    assert marked >= set(range(0, 100_000, 10))
    assert len(marked) < 10_200
    assert possibly_in(ids, "doc", keys.limit(0)).where("_marked").count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(500, i) for i in range(501, 900)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (3, 9), (9, 3)], "a long, b long")
    got = {r.id: r.component for r in components(edges).collect()}
    want = {i: 100 for i in range(100, 181)} | {i: 500 for i in range(500, 900)} | {3: 3, 9: 3}
    assert got == want


def test_with_ends_deals_an_id_of_many_pairs(spark):
    pairs = spark.range(1, 9000).selectExpr("0L as a", "id as b").union(spark.createDataFrame([(5, 6), (6, 0)], "a long, b long"))
    facts = spark.range(9000).selectExpr("id", "id * 2 as twice")
    met = with_ends(pairs, facts)
    assert met.columns == ["a", "b", "of_a", "of_b"]
    assert met.where("of_a.twice = 2 * a and of_b.twice = 2 * b").count() == met.count() == 9001
