"""Main text of web pages, by a linear-chain conditional random field.

A page is read as the sequence of its text blocks.  Each block is described
by the tags it stands in, by the words of their class, id and role
attributes, and by its text; the field weighs these features and the labels
of neighbouring blocks, and Viterbi decoding picks the best labelling of the
page as a whole.  It is trained on labelled pages in common layouts.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeworks.llm.common import map_slices

# Elements within a line of text, and elements whose content is never text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr br img object "
             # formulas and drawings
             "math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder "
             "mover munderover mmultiscripts mtable mtr mtd semantics annotation svg g path circle rect line polyline "
             "polygon ellipse text tspan defs use symbol".split())
# Silent elements that can stand within a line and don't end it.
WITHIN = set("script style template noscript iframe select textarea button".split())
SILENT = WITHIN | {"head", "title"}
# Elements that can stand in a head; any other ends it, as text does.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An open element that a new one of these closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "aside", "nav", "footer", "header", "main"}


class BlockReader(HTMLParser):
    """Collects ``(context, text, characters within links)`` of every block with text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple, str, int]] = []
        self.open: list[tuple[str, tuple]] = []
        self.parts: list[str] = []
        # The open elements' features, gathered when a block's first text arrives.
        self.context: tuple | None = None
        self.linked = self.links = self.silent = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.context, text, self.linked))
        self.parts, self.linked, self.context = [], 0, None

    def close_to(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.silent -= tag in SILENT
        del self.open[at:]

    def end_head(self) -> None:
        """Pages may leave out the tags that end a head and begin a body."""
        if self.open and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)
            self.end_block()

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            return
        if tag in WITHIN:
            self.open.append((tag, (tag,)))
            self.silent += 1
            return
        if tag == "body" and self.silent:
            self.close_to(0)
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in CLOSES.get(tag, {"p"}):
                self.close_to(at)
                break
            if self.open[at][0] in SCOPE:
                break
        if tag not in VOID:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            hints = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
            self.open.append((tag, (tag, *("." + h for h in hints))))
            self.silent += tag in SILENT
        self.end_block()

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                break
        if tag not in WITHIN:
            self.end_block()

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.silent:
            if self.context is None and data.strip():
                self.context = tuple(dict.fromkeys(x for _, features in self.open for x in features))
            self.parts.append(data)
            self.linked += self.links * len(data)


def read_blocks(html: str) -> list[tuple[tuple, str, int]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def text_features(text: str, linked: int) -> tuple:
    """Size, share of links and ending of a block."""
    size = min(4, len(text).bit_length() // 2)
    return f"size {size}", f"links {min(3, 4 * linked // len(text))}", "sentence" if text[-1] in ".!?…:;»”\"" else "no stop"


# ---- labelled pages: every main text starts with MAIN

MAIN = "\x02"
BODY = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
        '<div id="article-body">{}</div>', '<section class="post entry">{}</section>', '<div class="story text">{}</div>',
        '<div class="page"><article class="post">{}</article></div>', '<div role="main">{}</div>']
MARKS = [("nav", ""), ("nav", "menu"), ("ul", "menu nav"), ("div", "navbar navigation"), ("div", "breadcrumb"), ("header", ""),
         ("header", "site header"), ("div", "header top"), ("div", "masthead banner"), ("aside", ""), ("aside", "sidebar"),
         ("div", "sidebar widget"), ("div", "ad"), ("div", "ads advert"), ("div", "advertisement sponsored"), ("div", "promo"),
         ("div", "cookie notice"), ("div", "consent banner"), ("p", "notice"), ("div", "alert"), ("form", ""),
         ("form", "newsletter subscribe"), ("div", "share social"), ("div", "related recommended"), ("footer", ""),
         ("footer", "site footer"), ("div", "footer copyright"), ("section", "comments"), ("div", "comment"),
         ("ol", "comment list"), ("div", "reader comments discussion"), ("div", "disqus thread"), ("div", "popup modal"), ("div", "pagination")]


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    """Pages in varied layouts, with the extra parts around, before and within the main text."""
    random = np.random.default_rng(seed)

    def words(sentence: bool) -> str:
        n = int(random.integers(1, 60) if sentence else random.integers(1, 9))
        return " ".join(["word"] * n) + ("." if sentence and random.random() < 0.9 else "")

    def extra() -> str:
        tag, name = MARKS[random.integers(len(MARKS))]
        inner = "li" if tag in ("ul", "ol") else ["p", "div", "h3", "li"][random.integers(4)]
        link = random.random() < 0.5
        items = [f"<{inner}>" + (f"<a>{words(False)}</a>" if link else words(random.random() < 0.6)) + f"</{inner}>"
                 for _ in range(random.integers(1, 6))]
        if tag == "p" or random.random() < 0.3:
            items = [words(random.random() < 0.7)]
        return f'<{tag} class="{name}">' + "".join(items) + f"</{tag}>"

    pages = []
    for _ in range(count):
        main = ["<h1>" + MAIN + words(False) + "</h1>"] if random.random() < 0.8 else []
        for _ in range(random.integers(1, 14)):
            tag = ["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"]
            tag = tag[random.integers(len(tag))]
            text = words(tag != "h2" and random.random() < 0.9)
            main.append(f"<{tag}>{MAIN}" + (f"<a>{text}</a>" if random.random() < 0.06 else text) + f"</{tag}>")
            if random.random() < 0.08:
                main.append(extra())
        around = [[extra() for _ in range(random.integers(0, 5))] for _ in range(2)]
        pages.append("<body>" + "".join(around[0]) + BODY[random.integers(len(BODY))].format("".join(main))
                     + "".join(around[1]) + "</body>")
    return pages


class BlockField:
    """Weights of a two-label chain: 0 other, 1 main text."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.names, self.weights, self.moves = names, weights, moves
        self.known: dict[tuple, float] = {}

    @classmethod
    def train(cls, pages: list[str], steps: int = 200, penalty: float = 1e-3) -> BlockField:
        """Maximise the conditional likelihood of the labelled pages by gradient ascent."""
        sequences = []
        for page in pages:
            blocks = read_blocks(page)
            labels = [b[1].startswith(MAIN) for b in blocks]
            sequences.append([((*c, *text_features(t.strip(MAIN), n)), y) for (c, t, n), y in zip(blocks, labels)])
        names = {x: i for i, x in enumerate(sorted({f for s in sequences for fs, _ in s for f in fs}))}
        longest = max(map(len, sequences))
        x = np.zeros((len(sequences), longest, len(names)), np.float32)
        y, real = np.zeros(x.shape[:2], int), np.zeros(x.shape[:2], bool)
        for i, s in enumerate(sequences):
            for t, (features, label) in enumerate(s):
                x[i, t, [names[f] for f in features]] = 1
                y[i, t], real[i, t] = label, True
        theta, moves = np.zeros(len(names)), np.zeros((2, 2))
        speed, speed_moves = np.zeros(len(names)), np.zeros((2, 2))
        pair = real[:, 1:, None, None] & real[:, :-1, None, None]
        seen = (pair * (np.eye(2)[y[:, :-1]][..., None] * np.eye(2)[y[:, 1:]][:, :, None, :])).sum((0, 1))
        for _ in range(steps):
            score = np.where(real, x @ theta, 0.0)
            own = np.stack([np.zeros_like(score), score], axis=2)
            forward, backward = [own[:, 0]], [np.zeros_like(own[:, 0])]
            for t in range(1, longest):
                step = np.logaddexp.reduce(forward[-1][:, :, None] + moves, axis=1) + own[:, t]
                forward.append(np.where(real[:, t, None], step, forward[-1]))
                s = longest - t
                step = np.logaddexp.reduce(moves + (own[:, s] + backward[-1])[:, None, :], axis=2)
                backward.append(np.where(real[:, s, None], step, 0.0))
            f, b = np.stack(forward, 1), np.stack(backward[::-1], 1)
            total = np.logaddexp.reduce(f[:, -1], axis=1)
            chance = np.exp(f[..., 1] + b[..., 1] - total[:, None]) * real
            pairs = np.exp(f[:, :-1, :, None] + moves + (own + b)[:, 1:, None, :] - total[:, None, None, None]) * pair
            slope = np.einsum("ntk,nt->k", x, (y - chance) * real) / len(x) - penalty * theta
            slope_moves = (seen - pairs.sum((0, 1))) / len(x) - penalty * moves
            speed, speed_moves = 0.9 * speed + slope, 0.9 * speed_moves + slope_moves
            theta, moves = theta + 0.05 * speed, moves + 0.05 * speed_moves
        return cls(names, theta, moves)

    def score(self, features: tuple) -> float:
        if features not in self.known:
            if len(self.known) > 100_000:
                self.known = {}
            self.known[features] = sum(self.weights[self.names[f]] for f in features if f in self.names)
        return self.known[features]

    def decode(self, blocks: list[tuple[tuple, str, int]]) -> list[bool]:
        """Viterbi: whether each block belongs to the main text."""
        (stay0, enter), (leave, stay1) = self.moves.tolist()
        other, main, back = 0.0, 0.0, []
        for i, (context, text, linked) in enumerate(blocks):
            own = self.score(context) + self.score(text_features(text, linked))
            if i:
                back.append((leave + main > stay0 + other, stay1 + main > enter + other))
                other, main = max(stay0 + other, leave + main), max(enter + other, stay1 + main)
            main += own
        labels = [main > other] if blocks else []
        for from_other, from_main in reversed(back):
            labels.append(from_main if labels[-1] else from_other)
        return labels[::-1]


def main_text(html: str | None, field: BlockField) -> str:
    blocks = read_blocks(html or "")
    return "\n".join(text for (_, text, _), keep in zip(blocks, field.decode(blocks)) if keep)


def extract_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page, blocks joined by line breaks.

    Null and empty pages, and pages without main text, give an empty text.
    """
    field = field or BlockField.train(labelled_pages())

    def run(piece):
        texts = [main_text(x, field) for x in piece.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()),
             pa.array([len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return map_slices(pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")),
                      run, "page_id bigint, url string, text string, n_chars bigint", "html")
