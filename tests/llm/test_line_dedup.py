import random

from pyspark.sql.functions import col, lit

from seasonlake.llm import line_dedup
from seasonlake.llm.columns import extract_host
from tests.compare import collect_multiset
from tests.llm.corpus import collect_by_id, documents, with_clashing_columns


def site(site_name, first_id: int, n_pages: int, n_with_footer: int) -> list[tuple]:
    footers = [" Footer\r\nFooter\n" * (n < n_with_footer) for n in range(n_pages)]
    return [
        (first_id + n, f"story {n}\n\n{footers[n]}end {n}", site_name)
        for n in range(n_pages)
    ]


def test_boilerplate_thresholds_apply_per_site(spark):
    rows = (
        site("often", 0, 10, 4)
        + site("on the ratio", 100, 10, 3)
        + site("tiny", 200, 2, 2)
    )
    result = collect_by_id(
        line_dedup.drop_boilerplate(documents(spark, rows), max_ratio=0.3, min_pages=3)
    )
    assert result[0][1:] == ("story 0\n\nend 0", "often", 5, 2)
    assert all(result[n].text == text for n, text, _ in rows[4:])


def test_retained_lines_match_brute_force(spark):
    rng = random.Random(44)

    def generate_line() -> str:
        return rng.choice(
            ["", " ", "\t"]
        ) + f"no {int(rng.paretovariate(0.7))}" * rng.randrange(3)

    sites = ["hot"] * 8 + ["b", "b", "c", None]
    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(7))) for _ in range(400)
    ]
    rows = [(n, text, rng.choice(sites)) for n, text in enumerate(texts)]

    def should_keep(line: str, site_name: str | None) -> bool:
        pages = {text for _, text, source in rows if source == site_name}
        count = sum(line.strip() in map(str.strip, page.split("\n")) for page in pages)
        return not line.strip() or count < 4 or count <= len(pages) / 16

    result_df = line_dedup.drop_boilerplate(
        documents(spark, rows), max_ratio=1 / 16, min_pages=4
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        n: "\n".join(line for line in text.split("\n") if should_keep(line, site_name))
        for n, text, site_name in rows
    }


def test_duplicate_articles_count_as_one_page(spark):
    rows = site("a", 0, 10, 6) + [
        (100 + n, "viral\nFooter\narticle", "a") for n in range(50)
    ]
    docs = documents(spark, rows)
    assert collect_multiset(
        line_dedup.find_boilerplate_lines(docs), "pages", "site_pages"
    ) == {(7, 11): 1}
    assert (
        collect_by_id(line_dedup.drop_boilerplate(docs))[100].text == "viral\narticle"
    )


def test_handles_edge_case_rows_without_broadcast_joins(spark, no_broadcast):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        *site(None, 0, 6, 6),
        *((10 + n, f"{long_text}\nown {n}", "long") for n in range(5)),
        (20, None, None),
        (21, "", None),
        (None, "Footer", None),
        (None, "Footer", None),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_lines", lit("stale")
    )
    result_df = line_dedup.drop_boilerplate(docs)
    assert result_df.columns == [*docs.columns, "n_dropped_lines"]
    assert collect_multiset(
        result_df, "doc_id", "text", "n_lines", "n_dropped_lines", "site"
    ) == {
        **{(n, f"story {n}\n\nend {n}", 5, 2, "extra"): 1 for n in range(6)},
        **{(10 + n, f"own {n}", 20_001, 20_000, "extra"): 1 for n in range(5)},
        (20, None, 0, 0, "extra"): 1,
        (21, "", 1, 0, "extra"): 1,
        (None, "", 1, 1, "extra"): 2,
    }


def test_groups_pages_by_url_host(spark):
    urls = [
        "http://A.example/x y",
        "https://www.a.example:8/",
        "//me@a.example?q",
        "no url",
        None,
    ]
    docs = documents(spark, [(n, f"menu\n{n}", url) for n, url in enumerate(urls)])
    result_df = line_dedup.drop_boilerplate(
        docs, extract_host(col("source")), 0.5, min_pages=3
    )
    assert sorted(row.text for row in result_df.collect()) == [
        "0",
        "1",
        "2",
        "menu\n3",
        "menu\n4",
    ]


def test_empty_input(spark):
    assert line_dedup.drop_boilerplate(documents(spark, [])).count() == 0
