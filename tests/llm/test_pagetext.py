"""Blocks of odd markup, gradients against differences, and held-out pages without telling tags."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm import pagetext


def made_up_page(i: int) -> str:
    """A page invented for the test."""
    menu = "".join(f"<li><a href='/{k}'>Item {k}</a></li>" for k in range(i % 5 + 2))
    body = "".join(f"<p>Sentence {k} of a <b>long</b> story&#33; It goes on &amp; on.</p>" for k in range(i % 4 + 1))
    return f"<html><head><title>T{i}</title></head><body><nav><ul>{menu}</ul></nav><article><h1>Story {i}</h1>{body}</article><footer>&copy; site</footer>"


def test_blocks():
    page = "a&nbsp;<b>b</b>\n c<!-- <p>x --><p title='>'>d<p>e<script>if (a</p>b) '<p>'</script>f</div></p><br>g<style>"
    assert [t for _, t in pagetext.blocks(page)] == ["a b c", "d", "ef", "g"]
    assert pagetext.blocks("") == [] and pagetext.blocks("<p> </p><!-- open") == []

    # Drawings that close themselves, and made-up tags whose quotes don't pair up.
    assert [t for _, t in pagetext.blocks("<p>a</p><svg width=1 /><p>b</p><svg d='/>'/>c<svg><p>d</svg>e")] == ["a", "b", "ce"]
    assert [t for _, t in pagetext.blocks("<p class='x>hello</p><p title=\"y>end")] == ["hello", "end"]


def test_gradients():
    model = pagetext.Labeller.new()
    model = pagetext.Labeller(*(w.astype(np.float64) for w in (model.inputs, model.states, model.output)))
    draw = np.random.default_rng(2)
    x, there = draw.normal(size=(2, 5, pagetext.INPUT)), np.array([[1.0] * 5, [1.0] * 3 + [0.0] * 2])
    wanted = draw.integers(0, 2, size=(2, 5)) * there

    def loss() -> float:
        p = model.forward(x, there)[0]
        return float(-(there * (wanted * np.log(p) + (1 - wanted) * np.log(1 - p))).sum() / there.sum())

    for weights, gradient in zip((model.inputs, model.states, model.output), model.gradients(x, there, wanted), strict=True):
        at = tuple(draw.integers(0, n) for n in weights.shape)
        weights[at] += 1e-4
        high = loss()
        weights[at] -= 2e-4
        low = loss()
        weights[at] += 1e-4
        assert abs((high - low) / 2e-4 - gradient[at]) < 1e-3


def test_held_out_pages(spark):
    df = spark.createDataFrame([(i, made_up_page(i), "clash") for i in range(80)], "page_id long, html string, text string")
    model = pagetext.fit(df.where("page_id < 40"))
    odd = spark.createDataFrame([(100, None, ""), (101, "", ""), (102, "<p>" * 3000, "")], df.schema)
    found = {r.page_id: r.text for r in pagetext.main_text(df.where("page_id >= 40").union(odd), model, keep=["page_id"]).collect()}
    assert found[100] == found[101] == found[102] == ""
    for i in range(40, 80):
        expected = [f"Story {i}"] + [f"Sentence {k} of a long story! It goes on & on." for k in range(i % 4 + 1)]
        assert found[i] == "\n".join(expected)


def test_every_word_and_the_end_of_long_pages_count():
    one, two = (pagetext.vectors([(("p",), " ".join(["a", word] * 64))]) for word in ("b", "c"))
    assert (one != two).any()
    page = [(("article", "p"), "some words")] * 250 + [(("footer", "p"), "some words")] * 150
    model = pagetext.train([page], steps=60)
    chances = model.forward(*pagetext._padded([pagetext.vectors(page)]))[0][0]
    assert chances[:200].mean() > 0.5 > chances[-100:].mean()
