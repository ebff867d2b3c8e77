"""Retrieval jobs: vector search over ``embeddings``, text similarity, and
answers grounded in retrieved passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.evaluation import responses as resp
from tablewright.inference import calls
from tablewright.operators.relational import join_lookup
from tablewright.plans.traces import last_user_messages
from tablewright.retrieval import embed, search
from tablewright.retrieval.keywords import keyword_search
from tablewright.session import configure, load, materialize, scratch_path

SEARCH_K = 4


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "embeddings")


def vector_similarity_search(spark: SparkSession, data_dir: str, k: int = SEARCH_K) -> DataFrame:
    """Exact top-k cosine neighbours of every label-0 vector among all
    vectors (itself included)."""
    e = _embeddings(spark, data_dir)
    queries = e.filter(F.col("label") == 0).select(F.col("vec_id").alias("query_id"),
                                                   F.col("embedding").alias("qvec"))
    index = e.select("vec_id", F.col("embedding").alias("ivec"))
    return search.exact_search(queries, index, k)


def vector_similarity_search_approx(spark: SparkSession, data_dir: str, k: int = SEARCH_K
                                    ) -> DataFrame:
    """Approximate top-k neighbours of every vector (inverted-file search)."""
    e = _embeddings(spark, data_dir)
    queries = e.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("qvec"))
    index = e.select("vec_id", F.col("embedding").alias("ivec"))
    return search.approx_search(queries, index, k)


def search_index(index: DataFrame, questions: DataFrame, embedder_factory, k: int = SEARCH_K) -> DataFrame:
    """The k documents of a stored index most similar to each question.

    ``index`` has ``id``, ``document`` and ``embedding`` (see ``sync_index``),
    ``questions`` has ``request_id`` and ``question``. Only the questions are
    embedded, each distinct one once. Returns ``request_id``, ``rank``, ``id``,
    ``document`` and ``score`` (cosine, six digits), ties by smaller id.
    """
    # numbers that follow the order of the ids, so that ties can go by them
    numbered = materialize(index.repartitionByRange("id").sortWithinPartitions("id").select(
        F.monotonically_increasing_id().alias("vec_id"), "id", "document", F.col("embedding").alias("ivec")))
    distinct = questions.where("question IS NOT NULL").select("question").distinct()
    asked = materialize(embed.embed_with(distinct, "question", "qvec", embedder_factory)
                        .withColumn("query_id", F.monotonically_increasing_id()))
    hits = search.exact_search(asked.select("query_id", "qvec"), numbered.select("vec_id", "ivec"), k, digits=6)
    documents = hits.join(numbered.select("vec_id", "id", "document"), "vec_id")
    requests = join_lookup(questions.select("request_id", "question"), asked.select("question", "query_id"), "question")
    return requests.join(documents, "query_id").select("request_id", "rank", "id", "document", "score")


def logged_question_search(spark: SparkSession, data_dir: str, index: DataFrame, embedder_factory) -> DataFrame:
    """Product documents for the question of every logged request."""
    return search_index(index, last_user_messages(spark, data_dir), embedder_factory)


def review_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of hashed term vectors between each review and its
    product's catalog description (NULL when either text is missing)."""
    configure(spark)
    reviews = load(spark, data_dir, "product_reviews").select("review_id", "productid", "review")
    catalog = load(spark, data_dir, "product_catalog").select("productid", "description")
    # a vector per product, not per review; stored, as the join measures it first
    described = materialize(embed.hashed_text_vectors(catalog, "description", "_dv").select("productid", "_dv"))
    pairs = join_lookup(embed.hashed_text_vectors(reviews, "review", "_rv"), described, "productid", "left")
    return pairs.select("review_id", "productid",
                        embed.cosine("_rv", "_dv").alias("similarity"))


# Relevance threshold on the question-answer cosine of hashed term vectors.
RELEVANCE_THRESHOLD = 0.1


def response_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline relevance without ground truth: lexical cosine similarity
    between the last user question and the answer, with a threshold."""
    configure(spark)
    t = load(spark, data_dir, "agent_traces").select(
        "request_id", resp.last_user_message(F.col("request.messages")).alias("question"),
        resp.response_text("response").alias("answer"))
    t = embed.hashed_text_vectors(t, "question", "_qv")
    t = embed.hashed_text_vectors(t, "answer", "_av")
    score = embed.cosine("_qv", "_av")
    return t.select("request_id", score.alias("relevance_score"),
                    F.when(F.col("answer").isNull() | (F.col("answer") == ""), None)
                    .otherwise(F.coalesce(score >= RELEVANCE_THRESHOLD, F.lit(False)))
                    .alias("relevant"))


def document_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best documents for every benchmark question by the words they
    share, rare words counting more: ``item_id``, ``rank``, ``doc_id`` and the
    BM25 ``score``."""
    configure(spark)
    questions = load(spark, data_dir, "benchmark").select(F.col("item_id").alias("question_id"), F.col("text").alias("question"))
    hits = keyword_search(questions, load(spark, data_dir, "documents").select("doc_id", "text"), SEARCH_K)
    return hits.withColumnRenamed("question_id", "item_id")


DOCUMENT_KEYWORD_SEARCH_SQL = r"""
WITH d AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS words
           FROM documents WHERE text IS NOT NULL),
q AS (SELECT DISTINCT item_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+')) AS word FROM benchmark),
f AS (SELECT doc_id, len(any_value(words)) AS l, word, count(*) AS f
      FROM (SELECT doc_id, words, unnest(words) AS word FROM d) WHERE word IN (SELECT word FROM q) GROUP BY doc_id, word),
w AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM f),
s AS (SELECT item_id, doc_id, round(sum(ln(1 + ((SELECT count(*) FROM d) - n + 0.5) / (n + 0.5)) * f * 2.2
             / (f + 1.2 * (0.25 + 0.75 * l / (SELECT avg(len(words)) FROM d)))), 6) AS score
      FROM q JOIN w USING (word) GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM s QUALIFY rank <= 4
"""


RAG_INSTRUCTIONS = ("Answer the question using only the context passages. "
                    "If the context does not contain the answer, say so.\n\n")


def answer_with_context_frames(questions: DataFrame, corpus: DataFrame, backend_factory,
                               results_path: str, k: int = SEARCH_K) -> DataFrame:
    """Retrieves the k best corpus passages for each question by keyword
    search, builds a prompt with the passages in rank order, and asks the
    model. ``questions``: (question_id, question); ``corpus``: (doc_id, text),
    both with unique ids."""
    hits = materialize(keyword_search(questions, corpus, k)).select(
        F.col("question_id").alias("query_id"), "rank", F.col("doc_id").alias("vec_id"))
    passages = join_lookup(corpus.select(F.col("doc_id").alias("vec_id"), "text"), hits, "vec_id")
    context = passages.groupBy("query_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "text"))),
        lambda p: F.concat(F.lit("[passage "), p["vec_id"].cast("string"), F.lit("]\n"),
                           p["text"])), "\n\n").alias("context"),
        F.array_sort(F.collect_list(F.struct("rank", "vec_id"))).alias("_ranked"))
    rows = questions.join(context, questions["question_id"] == context["query_id"], "left")
    prompt = F.concat(F.lit(RAG_INSTRUCTIONS), F.lit("Context:\n"),
                      F.coalesce("context", F.lit("")), F.lit("\n\nQuestion: "), F.col("question"))
    out = calls.model_query(rows, prompt, backend_factory, results_path, result="answer")
    return out.select("question_id", "question",
                      F.transform("_ranked", lambda p: p["vec_id"]).alias("passage_ids"),
                      "answer", "error")


def answer_with_context(spark: SparkSession, data_dir: str, backend_factory) -> DataFrame:
    """Benchmark questions answered over passages retrieved from the documents."""
    configure(spark)
    questions = load(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("question_id"), F.col("text").alias("question"))
    corpus = load(spark, data_dir, "documents").select("doc_id", "text")
    return answer_with_context_frames(questions, corpus, backend_factory,
                                      scratch_path(spark, "rag_calls"))
