import corpus_pipeline
from tests.llm.conftest import invented_text


def rows_of(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_row_of_each_group_of_copies_stays(spark, make_docs):
    one, two, three, four = (invented_text(k, 100) for k in range(20, 24))
    docs = make_docs([(1, one, "web"), (1, one, "web"), (2, one + " end", "web"), (2, two, "web"),
                      (None, one, "web"), (None, three, "web"), (None, three, "web"),
                      (None, four, "web"), (3, None, "web"), (3, "", "web")])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert rows_of(left) == sorted([(1, one), (2, two), (None, three), (None, four), (3, None),
                                    (3, "")], key=str)


def test_toxic_rows_go_by_their_text_or_label(spark, make_docs, scratch):
    """The word that marks toxic texts is made up for the test; one labelled text lacks it."""
    clean = [(k, invented_text(k, 30), "web") for k in range(100, 200)]
    toxic = [(k, invented_text(k, 30) + " zzquorv" * 4, "web") for k in range(200, 240)]
    toxic.append((500, invented_text(500, 30), "web"))
    spark.createDataFrame([(k, int(k >= 200)) for k, _, _ in clean + toxic],
                          "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    odd = [(None, toxic[0][1], "web"), (None, clean[0][1], "web"), (1, toxic[1][1], "web"),
           (1, clean[1][1], "web")]
    docs = make_docs(clean + toxic + odd)
    left = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert left.columns == docs.columns
    assert rows_of(left) == sorted([r[:2] for r in (*clean, odd[1], odd[3])], key=str)
