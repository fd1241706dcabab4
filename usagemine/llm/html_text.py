"""Main text of web pages: a recurrent network labels every block of a page in the context of all others."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import escape, unescape
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag up to the end that its quotes leave open, or else (group 7) to the next one.
TAG = r"""<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+>|([^>]*>))"""
SIMPLE_TAG = r"<(/?)([a-z][^\s/>]*)(([^>]*>))"


def _markup(silent: str, opened: str = "") -> tuple[re.Pattern, re.Pattern]:
    """A comment, one of the ``silent`` elements, a declaration or a tag, without and with regard to quotes.

    Groups 1 and 3 take part if a comment or an element is never closed.
    """
    return tuple(re.compile(rf"<!--.*?(?:-->|(\Z))|<({silent})(?=[\s/>])[^>]*{opened}>.*?(?:</\2(?=[\s/>])[^>]*>|(\Z))|<[!?][^>]*>|{tag}", re.I | re.S)
                 for tag in (SIMPLE_TAG, TAG))


#: Outside drawings, elements without text of the page whose content is no markup; they have no self-closing form.
MARKUP = _markup("script|style|noscript|title|textarea|iframe")
#: Within drawings, any element can close itself.
DRAWN = _markup("script|style", "(?<!/)")
#: Elements without text of the page whose content is markup.
UNSEEN = frozenset(("svg", "object", "template"))
ANY_UNSEEN = re.compile(rf"<(?:{'|'.join(sorted(UNSEEN))})[\s/>]", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements within a block; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark picture q "
                   "s samp small source span strike strong sub sup time tt u var video wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of their kind.
REPEATED = frozenset("p li dt dd tr td th option".split())
#: Elements open at once; those nested deeper count as part of the last.
DEPTH = 100
BUCKETS, WIDTH, HIDDEN = 1 << 12, 12, 12


@dataclass
class TextBlock:
    """A block's text, the tags and names of the elements around it, and how much of it is linked."""

    text: str
    path: tuple[str, ...]
    linked: float


def _marks(html: str, drawn: Callable[[], bool] = lambda: False) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, tag, whether it is a closing one, and attributes of all markup; the tag is empty for what is none.

    Each part of the page is read once.  Nothing is tried behind the last ``>`` but a comment
    that never ends, and once a tag's quotes stay open to the end of the page, quotes no longer
    count.
    """
    at, last, quotes = 0, html.rfind(">") + 1, True
    while found := (DRAWN if drawn() else MARKUP)[quotes].search(html, at, last):
        start, at = found.span()
        if found[1] is not None or found[3] is not None:
            yield start, len(html), "", False, ""
            return
        quotes = quotes and found[7] is None
        yield start, at, (found[5] or "").lower(), bool(found[4]), found[6] or ""
    if (start := html.find("<!--", max(at, last))) >= 0:
        yield start, len(html), "", False, ""


def without_unseen(html: str) -> str:
    """``html`` without :data:`UNSEEN` elements; of one that is never closed only the tag goes, as the page may follow it."""
    if not ANY_UNSEEN.search(html):
        return html
    opened: list[tuple[str, int]] = []
    cuts: list[tuple[int, int]] = []
    for start, at, tag, closing, attributes in _marks(html, lambda: bool(opened) and opened[-1][0] == "svg"):
        if tag not in UNSEEN:
            continue
        if closing:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if depth is not None:
                start = opened[depth][1]
                del opened[depth:]
                while cuts and cuts[-1][0] >= start:
                    cuts.pop()
        elif (tag != "svg" or not attributes.endswith("/>")) and len(opened) < DEPTH:
            opened.append((tag, start))
        cuts.append((start, at))
    ends = [0, *(end for _, end in cuts)]
    return "".join(html[a:b] for a, b in zip(ends, [*(start for start, _ in cuts), len(html)]))


def page_blocks(html: str) -> list[TextBlock]:
    """Blocks with text in page order; white space is one space, character references are decoded in each run of text."""
    html = without_unseen(html)
    blocks: list[TextBlock] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = in_link = 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            blocks.append(TextBlock(text, tuple(n for _, names in stack for n in names), min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        parts.append(unescape(raw))
        linked += len(raw.strip()) * (in_link > 0)

    end = 0
    for start, at, tag, closing, attributes in _marks(html):
        if start > end:
            add(html[end:start])
        end = at
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
            in_link = 0
        elif tag == "a":
            in_link = int(not closing)
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID and tag not in INLINE:
            if tag in REPEATED:
                depth = next((i for i in range(len(stack) - 1, max(len(stack) - 3, -1), -1) if stack[i][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            if len(stack) < DEPTH:
                own = " ".join(x for m in NAMES.findall(attributes) for x in m).lower()
                stack.append((tag, (tag, *(f".{n}" for n in re.split(r"[^a-z]+", own) if n))))
    if end < len(html):
        add(html[end:])
    close()
    return blocks


class Buckets(dict):
    """Buckets of hashed words; the memory is emptied when it is full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode()) % BUCKETS
        return bucket


def block_inputs(block: TextBlock, buckets: Buckets) -> tuple[list[int], list[int], tuple[float, ...]]:
    """Buckets of the names around a block and of its words, and plain figures."""
    words, size, find = block.text.lower().split(" "), len(block.text), buckets.__getitem__
    figures = (math.log1p(size) / 6, block.linked, math.log1p(len(words)) / 4,
               sum(map(block.text.count, ".,;")) / size * 10, float(block.text[-1] in ".!?:\""))
    return [*map(find, ("page", *block.path))], [*map(find, words)], figures


class PageBatch:
    """Inputs of many blocks laid end to end, with where each block's names and words start."""

    def __init__(self, blocks: list[tuple]) -> None:
        self.names, self.words = (np.array(list(chain.from_iterable(b[i] for b in blocks))) for i in (0, 1))
        self.name_starts, self.word_starts = (np.cumsum([0] + [len(b[i]) for b in blocks[:-1]]) for i in (0, 1))
        self.figures = np.array([b[2] for b in blocks], np.float32)


FIGURES = 5


class BlockLabeller:
    """A bidirectional long short-term memory over the blocks of a page, with a logistic unit for each block.

    A block's input is the mean vector of the names around it, that of its words, and
    its figures.
    """

    def __init__(self, seed: int = 0) -> None:
        self.buckets, rng = Buckets(), np.random.default_rng(seed)
        made = lambda *shape, scale=0.25: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"names": made(BUCKETS, WIDTH), "words": made(BUCKETS, WIDTH, scale=0.01),
                        "out": made(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"in_{way}": made(2 * WIDTH + FIGURES, 4 * HIDDEN), f"loop_{way}": made(HIDDEN, 4 * HIDDEN),
                             f"in_bias_{way}": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}

    def vectors(self, batch: PageBatch) -> np.ndarray:
        w = self.weights
        mean = lambda table, at, starts: np.add.reduceat(table[at], starts) / np.diff(starts, append=len(at))[:, None].astype(np.float32)
        return np.hstack([mean(w["names"], batch.names, batch.name_starts), mean(w["words"], batch.words, batch.word_starts),
                          batch.figures])

    def run(self, vectors: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logits of pages' blocks; ``at`` has the block of each page and place, or -1 behind the last."""
        w, h, (pages, steps) = self.weights, HIDDEN, at.shape
        states, trace, live = np.zeros((steps, pages, 2 * h), np.float32), {"f": [], "b": []}, at >= 0
        for way, columns in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            gates = vectors @ w[f"in_{way}"] + w[f"in_bias_{way}"]
            state, cell = np.zeros((2, pages, h), np.float32)
            for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
                mixed = gates[at[:, t]] + state @ w[f"loop_{way}"]
                enter, stay, leave = np.split(1 / (1 + np.exp(-np.clip(mixed[:, :3 * h], -30, 30))), 3, axis=1)
                fresh, on = np.tanh(mixed[:, 3 * h:]), live[:, t, None]
                after = np.where(on, stay * cell + enter * fresh, cell)
                shown = np.tanh(after)
                trace[way].append((t, state, cell, enter, stay, leave, fresh, shown))
                state, cell = np.where(on, leave * shown, state), after
                states[t, :, columns] = state
        return (states @ w["out"] + w["bias"]).T, {"states": states, "trace": trace}

    def slopes(self, batch: PageBatch, vectors: np.ndarray, at: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the loss by every weight, from its slopes by the logits (0 where there is no block)."""
        w, h, live = self.weights, HIDDEN, at >= 0
        found = {"out": np.einsum("nt,tnh->h", error, kept["states"]), "bias": error.sum(keepdims=True).ravel()}
        by_vector = np.zeros_like(vectors)
        for way, columns in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            by_state, by_cell = np.zeros((len(at), h)), np.zeros((len(at), h))
            by_gates, loops = np.zeros((len(vectors), 4 * h)), np.zeros_like(w[f"loop_{way}"])
            for t, state, cell, enter, stay, leave, fresh, shown in reversed(kept["trace"][way]):
                on = live[:, t, None]
                total = by_state + error[:, t, None] * w["out"][columns]
                own = np.where(on, total, 0)
                by_after = by_cell + own * leave * (1 - shown * shown)
                step = np.where(on, by_after, 0)
                mixed = np.hstack([step * fresh * enter * (1 - enter), step * cell * stay * (1 - stay),
                                   own * shown * leave * (1 - leave), step * enter * (1 - fresh * fresh)])
                by_gates[at[live[:, t], t]] += mixed[live[:, t]]
                loops += state.T @ mixed
                by_state = np.where(on, 0, total) + mixed @ w[f"loop_{way}"].T
                by_cell = np.where(on, by_after * stay, by_after)
            found |= {f"loop_{way}": loops, f"in_{way}": vectors.T @ by_gates, f"in_bias_{way}": by_gates.sum(0)}
            by_vector += by_gates @ w[f"in_{way}"].T
        for table, hashed, starts, columns in (("names", batch.names, batch.name_starts, slice(0, WIDTH)),
                                               ("words", batch.words, batch.word_starts, slice(WIDTH, 2 * WIDTH))):
            count = np.diff(starts, append=len(hashed))
            each = np.repeat(by_vector[:, columns] / count[:, None], count, axis=0)
            found[table] = np.stack([np.bincount(hashed, column, BUCKETS) for column in each.T], 1)
        return found


def _places(sizes: list[int]) -> np.ndarray:
    """Block numbers of pages laid end to end, one row a page, with -1 behind the last."""
    sizes = np.array(sizes)
    place = np.arange(max(sizes, default=0))
    return np.where(place < sizes[:, None], place + (np.cumsum(sizes) - sizes)[:, None], -1)


def label_pages(net: BlockLabeller, pages: list[list[TextBlock]]) -> list[list[bool]]:
    """Whether each block of each page belongs to the main text."""
    filled = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    labels: list[list[bool]] = [[] for _ in pages]
    if filled:
        vectors, first = net.vectors(PageBatch([block_inputs(b, net.buckets) for i in filled for b in pages[i]])), 0
        for part in np.array_split(filled, -(-len(filled) // 64)):
            at = _places([len(pages[i]) for i in part])
            logits = net.run(vectors[first:], at)[0]
            for row, i in enumerate(part):
                labels[i] = (logits[row, :len(pages[i])] > 0).tolist()
            first += sum(len(pages[i]) for i in part)
    return labels


class PageMaker:
    """Makes up pages of many layouts whose main text is known, to learn from; all words are invented."""

    MENU = "nav menu navbar navigation topnav breadcrumb tabs pagination".split()
    ASIDE = "sidebar aside widget related recommended popular trending tags social share promo ad ads advert banner sponsor sponsored".split()
    NOTICE = "cookie consent notice gdpr popup modal alert overlay newsletter subscribe signup paywall".split()
    TALK = "comments comment discussion replies reply responses disqus reviews".split()
    MAIN = "content article post entry story body text main page single blog news".split()
    LINES = ["accept all cookies", "we use cookies to improve this site", "subscribe to our newsletter", "sign in", "log in", "register now",
             "share this", "read more", "advertisement", "all rights reserved", "privacy policy", "terms of use", "leave a reply", "follow us",
             "related articles", "search", "back to top", "your email address", "most read"]

    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)
        parts = [c + v + e for c in "bdfgklmnprstvwz" for v in "aeiouéü" for e in ("", "n", "r", "s", "nt")]
        self.lexicon = ["".join(self.rng.choices(parts, k=self.rng.randint(1, 3))) for _ in range(3000)]
        self.plain = ["box", "wrap", "container", "inner", "row", "col", "module", "section", "block", "grid"]

    def words(self, low: int, high: int) -> str:
        return " ".join(self.rng.choices(self.lexicon, k=self.rng.randint(low, high)))

    def prose(self) -> str:
        r = self.rng
        made = " ".join(self.words(1, 18).capitalize() + r.choice("....!?,") for _ in range(r.choice([1, 1, 2, 4, 8])))
        if r.random() < 0.1:
            made = " ".join(w + r.choice(["###", "***", "$$$", "&&&", "%%%", "!!", " |"]) for w in made.split())
        return made

    def open(self, names: list[str]) -> tuple[str, str]:
        r = self.rng
        tag = r.choice(["div", "div", "section"])
        own = r.choice(names) + r.choice(["", "", "", "-" + r.choice(self.plain)])
        return f'<{tag} {r.choice(["class", "class", "id"])}="{own}{r.choice(["", " " + r.choice(self.plain)])}">', f"</{tag}>"

    def other(self, kind: str) -> str:
        """A part that is no main text."""
        r = self.rng
        line = lambda: escape(r.choice([r.choice(self.LINES), self.words(1, 9), self.prose()]))
        link = r.choice([lambda: self.words(1, 3), lambda: self.words(1, 1) + r.choice(["", "", ".", ","]), lambda: self.prose()[:40]])
        links = "".join(f'<li><a href="/{i}">{escape(link())}</a></li>' for i in range(r.randint(2, 9)))
        if kind == "menu":
            before, after = r.choice([("<nav>", "</nav>"), ("<header>", "</header>"), self.open(self.MENU)])
            return f"{before}<ul>{links}</ul>{after}"
        if kind == "aside":
            before, after = r.choice([("<aside>", "</aside>"), self.open(self.ASIDE), self.open(self.ASIDE)])
            return before + r.choice([line(), escape(self.prose()), f"<h3>{line()}</h3><ul>{links}</ul>", f"<p>{line()}</p>", f"<p>{line()}</p><p>{line()}</p>"]) + after
        if kind == "notice":
            before, after = self.open(self.NOTICE)
            return f"{before}<p>{line()}</p>{r.choice(['<button>OK</button>', ''])}{after}"
        if kind == "form":
            return f'<form action="/f"><label>{line()}</label><input name="q"><button>{line()}</button><p>{line()}</p></form>'
        if kind == "talk":
            before, after = self.open(self.TALK)
            one = lambda: r.choice(["<div class=\"comment\"><b>{}</b><p>{}</p></div>", "<li><p>{} {}</p></li>"]).format(self.words(1, 2), escape(self.prose()))
            return before + f"<h3>{line()}</h3>" + "".join(one() for _ in range(r.randint(1, 6))) + after
        before, after = r.choice([("<footer>", "</footer>"), ("<footer>", "</footer>"), self.open(["footer", "copyright", "legal"])])
        return before + r.choice(["&copy; ", "", "2025 "]) + r.choice([line(), f"<p>{line()}</p><ul>{links}</ul>", f"site.example &middot; {line()}"]) + after

    def main(self) -> str:
        r = self.rng
        one = lambda: escape(self.prose())
        made = [f"<h1>{escape(self.words(1, 12))}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 2, 4, 7, 12, 20])):
            made.append(r.choices([f"<p>{one()}</p>", f"<p><b>{one()}<br>", f"<h2>{escape(self.words(1, 7))}</h2>", f"<ul><li>{one()}</li><li>{one()}</li></ul>",
                                   f"<blockquote>{one()}</blockquote>", f"<table><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr></table>",
                                   f"<pre>{one()}</pre>", f'<p>{one()} <a href="/x">{self.words(1, 4)}</a> {one()}</p>', f"<div>{one()}</div>",
                                   f"<figure><figcaption>{one()}</figcaption></figure>"], [14, 3, 2, 1, 1, 1, 1, 2, 1, 1])[0])
        return "".join(made)

    def page(self) -> tuple[list[TextBlock], list[bool]]:
        """Blocks of one page and whether each is main text."""
        r, mark = self.rng, "\x01"
        before, after = r.choice([("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), self.open(self.MAIN), self.open(self.MAIN)])
        main = self.main()
        if r.random() < 0.3:  # something foreign amid the text
            cut = main.find("<p>", len(main) // 2)
            main = main if cut < 0 else main[:cut] + mark + self.other(r.choice(["aside", "form", "notice"])) + mark + main[cut:]
        around = [self.other(k) for k in r.sample(["menu", "aside", "notice", "form", "aside", "menu"], r.randint(0, 4))]
        behind = [self.other(k) for k in r.sample(["talk", "aside", "form", "foot", "foot", "notice"], r.randint(0, 4))]
        if r.random() < 0.3:
            wrap = self.open(self.plain)
            around, behind = [wrap[0], *around], [*behind, wrap[1]]
        html = "".join(around) + before + mark + main + mark + after + "".join(behind)
        blocks, labels, inside = [], [], False
        # a mark stands between elements, so it comes out as a block of its own
        for block in page_blocks(html.replace(mark, f"<hr><i>{mark}</i><hr>")):
            if block.text == mark:
                inside = not inside
            else:
                blocks.append(block)
                labels.append(inside)
        return blocks, labels


def train_labeller(pages: int = 3000, batch: int = 50, passes: int = 6, seed: int = 0) -> BlockLabeller:
    """Fit the network to made-up pages; the same seed gives the same network."""
    maker, net = PageMaker(seed), BlockLabeller(seed)
    made = [([block_inputs(b, net.buckets) for b in blocks], labels) for blocks, labels in (maker.page() for _ in range(pages)) if blocks]
    mean, spread = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    step, total = 0, passes * len(made) // batch
    for _ in range(passes):
        maker.rng.shuffle(made)
        for first in range(0, len(made), batch):
            part = made[first:first + batch]
            inputs = PageBatch([b for blocks, _ in part for b in blocks])
            at, truth = _places([len(b) for b, _ in part]), np.array([y for _, labels in part for y in labels], float)
            vectors = net.vectors(inputs)
            logits, kept = net.run(vectors, at)
            error = np.where(at >= 0, 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - truth[at], 0) / len(truth)
            error, step = error.astype(np.float32), step + 1
            for name, slope in net.slopes(inputs, vectors, at, kept, error).items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope * slope - spread[name])
                if name == "words":  # common words alone are worth remembering
                    net.weights[name] *= 0.98
                rate = (0.01 if step < total // 2 else 0.003) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                net.weights[name] -= (rate * mean[name] / (np.sqrt(spread[name]) + 1e-8)).astype(np.float32)
    return net


def main_texts(pages: DataFrame, net: BlockLabeller | None = None) -> DataFrame:
    """Main text of every page, read from its whole HTML.

    Returns ``page_id, url, text``, one row per input row; kept blocks are joined by line
    ends in page order.  Null and empty pages, and those without main text, give an empty
    text.  Repeated rows are read each.  An empty table gives an empty result.  ``net``
    defaults to one trained by :func:`train_labeller`.
    """
    weights = (net or train_labeller()).weights

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = BlockLabeller()
        labeller.weights = weights
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                blocks = [page_blocks(h) for h in part["html"].to_pylist()]
                texts = ["\n".join(b.text for b, main in zip(*page) if main) for page in zip(blocks, label_pages(labeller, blocks))]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    asked = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return asked.mapInArrow(rows, f"page_id {asked.schema['page_id'].dataType.simpleString()}, url string, text string")
