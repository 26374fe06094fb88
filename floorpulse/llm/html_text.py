"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by link density, length and stop-word density.
The second resolves uncertain blocks from their nearest classified neighbours (Pomikálek,
"Removing Boilerplate and Duplicate Content from Web Corpora", 2011). Both passes also use hints
from the markup, such as whether a block is inside a menu or the article.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from html.parser import HTMLParser
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from floorpulse.llm.batches import sliced_udf, text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their they this to was we were which will with would you
    als auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach
    nicht sich sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas pour que qui
    se sont sur un une
    al como con del el las lo los más no para pero por su sus una y
    """.split())

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


class BlockLabel(Enum):
    """Block classification. The second pass resolves NEAR_GOOD and SHORT to GOOD or BAD."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


class Block(NamedTuple):
    """The text between two block boundaries, with its markup context.

    ``heading`` is the enclosing heading tag, if any. ``in_furniture`` marks blocks inside
    boilerplate elements. ``shared_depth`` counts the ancestors shared with the previous block.
    """

    text: str
    link_density: float
    heading: str
    in_furniture: bool
    in_article: bool
    shared_depth: int


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column by applying ``extract_main_text`` to ``html``.

    The result is empty if the page is null or has no main text. Malformed HTML is parsed on a
    best-effort basis. An existing ``text`` column is replaced; other columns pass through.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, rules) for html in htmls.to_pylist()],
            pa.large_string(),
        )

    extract_udf = sliced_udf(extract_batch, "string", streamed=True)
    return pages.withColumn("text", extract_udf(text_or_empty("html")))


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the GOOD blocks in page order, whitespace-normalized and separated by blank lines."""
    blocks = split_blocks(html)
    if not any(block.in_article for block in blocks):
        blocks = _infer_article(
            blocks, [classify_block(block, rules) for block in blocks]
        )
    labels = [classify_block(block, rules) for block in blocks]
    labels = resolve_uncertain_labels(blocks, _restrict_to_article(blocks, labels))
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    )


def split_blocks(html: str) -> list[Block]:
    """Parse a page into its visible blocks, decoding character references."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", html))
    parser.close()
    return parser.blocks()


def classify_block(block: Block, rules: BlockRules) -> BlockLabel:
    """Return the first-pass label. Article blocks low in stop words (e.g. tables) are NEAR_GOOD."""
    if block.in_furniture or block.link_density > rules.max_link_density:
        return BlockLabel.BAD
    if len(block.text) < rules.short_length:
        return (
            BlockLabel.BAD
            if block.link_density and not block.in_article
            else BlockLabel.SHORT
        )
    words = block.text.lower().replace(",", "").replace(".", "").split(" ")
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return BlockLabel.GOOD
    if stop_density >= rules.low_stop_density or block.in_article or block.heading:
        return BlockLabel.NEAR_GOOD
    return BlockLabel.BAD


def resolve_uncertain_labels(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """Resolve each run of uncertain blocks from the labels on either side (the second pass).

    Page boundaries count as BAD neighbours; inside the article, both sides count as GOOD.
    Between a GOOD and a BAD neighbour, the GOOD region extends to the farthest NEAR_GOOD block,
    and backwards to a heading that introduces it.
    """
    resolved = list(labels)
    padded_labels = [BlockLabel.BAD, *labels, BlockLabel.BAD]
    is_uncertain = [
        label in (BlockLabel.SHORT, BlockLabel.NEAR_GOOD) for label in labels
    ]
    for (uncertain, in_article), indices in groupby(
        range(len(labels)),
        lambda index: (is_uncertain[index], blocks[index].in_article),
    ):
        if not uncertain:
            continue
        run = list(indices)
        good_before = in_article or padded_labels[run[0]] is BlockLabel.GOOD
        good_after = in_article or padded_labels[run[-1] + 2] is BlockLabel.GOOD
        near_good = [index for index in run if labels[index] is BlockLabel.NEAR_GOOD]
        start_candidates = near_good + [index for index in run if blocks[index].heading]
        # Fall back to NEAR_GOOD blocks if the page has no GOOD block.
        has_support = good_before or good_after or BlockLabel.GOOD not in labels
        first = run[0] if good_before else min(start_candidates, default=len(labels))
        last = run[-1] if good_after else max(near_good, default=-1)
        for index in run:
            resolved[index] = (
                BlockLabel.GOOD
                if has_support and first <= index <= last
                else BlockLabel.BAD
            )
    return resolved


def _infer_article(blocks: list[Block], labels: list[BlockLabel]) -> list[Block]:
    """Mark the lowest common ancestor of the title and the following body text as the article.

    Return the blocks unchanged if a BAD block separates the two, or if that ancestor spans the
    whole page or contains less than a third of the GOOD text.
    """
    title_idx = max(
        (i for i, block in enumerate(blocks) if block.heading == "h1"), default=-1
    )
    body_idx = next(
        (
            i
            for i in range(title_idx + 1, len(blocks))
            if labels[i] is not BlockLabel.SHORT
        ),
        -1,
    )
    if title_idx < 0 or body_idx < 0 or labels[body_idx] is BlockLabel.BAD:
        return blocks
    depth = min(block.shared_depth for block in blocks[title_idx + 1 : body_idx + 1])
    boundaries = [i for i, block in enumerate(blocks) if block.shared_depth < depth] + [
        len(blocks)
    ]
    article = next(
        range(start, end) for start, end in pairwise(boundaries) if end > body_idx
    )
    good_lengths = [
        len(block.text) * (label is BlockLabel.GOOD)
        for block, label in zip(blocks, labels)
    ]
    if len(article) == len(blocks) or 3 * sum(good_lengths[i] for i in article) < sum(
        good_lengths
    ):
        return blocks
    return [block._replace(in_article=i in article) for i, block in enumerate(blocks)]


def _restrict_to_article(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """Label blocks outside the article BAD, unless it is tiny relative to them (e.g. a teaser)."""
    labelled = list(zip(blocks, labels))
    inside_chars = sum(
        len(b.text)
        for b, label in labelled
        if b.in_article and label is not BlockLabel.BAD
    )
    outside_chars = sum(
        len(b.text)
        for b, label in labelled
        if not b.in_article and label is BlockLabel.GOOD
    )
    if 10 * inside_chars <= outside_chars:
        return labels
    return [label if block.in_article else BlockLabel.BAD for block, label in labelled]


@dataclass(slots=True, eq=False)
class _Element:
    """An open HTML element, including state inherited from its ancestors."""

    tag: str = ""
    is_unseen: bool = False
    is_link: bool = False
    heading: str = ""
    landmark: int = 0  # 2 inside an article, otherwise 1 inside the main element.
    furniture: "_Element | None" = field(default=None, repr=False)
    wraps_content: bool = False

    @property
    def in_furniture(self) -> bool:
        return self.furniture is not None and not self.furniture.wraps_content


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = [_Element()]
        self._n_open = Counter()
        self._seen_content = set()
        self._parts: list[tuple[str, _Element]] = []
        self._shared_depth = 0
        self._found: list[tuple[str, float, int, _Element]] = []

    def blocks(self) -> list[Block]:
        self._end_block()
        if not self._seen_content:
            self._free_titled_wrapper()
        max_landmark = max(
            (elem.landmark for *_, elem in self._found if not elem.in_furniture),
            default=0,
        )
        return [
            Block(
                text,
                link_density,
                elem.heading,
                elem.in_furniture,
                0 < max_landmark == elem.landmark,
                depth,
            )
            for text, link_density, depth, elem in self._found
        ]

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_block()
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._opened(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].is_unseen:
            self._parts.append((data, self._open[-1]))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as the start of a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        landmark = {"main": 1, "article": 2}.get(attributes.get("role") or tag, 0)
        element = _Element(
            tag,
            parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes),
            parent.is_link or (tag == "a" and "href" in attributes),
            tag if tag in _HEADING_TAGS else parent.heading,
            max(parent.landmark, landmark),
            parent.furniture,
        )
        if tag in _BOILERPLATE_TAGS or (
            tag not in ("html", "body") and _is_boilerplate(attributes)
        ):
            element.furniture = element
        if (landmark == 1 or (tag == "h1" and parent.landmark)) and not self._n_open[
            "aside"
        ]:
            self._free_content(element)
        return element

    def _free_content(self, element: _Element) -> None:
        """Treat the main element and the titled article as content despite boilerplate markers."""
        if element.tag in self._seen_content:
            return
        self._seen_content.add(element.tag)
        element.furniture = None
        for wrapper in self._open:
            wrapper.wraps_content = True
            if wrapper.landmark == element.landmark:
                break

    def _free_titled_wrapper(self) -> None:
        """Treat a boilerplate wrapper as content if it contains the title and most of the text.

        This applies only to forms and to elements flagged by their class, id or role.
        """
        char_counts = Counter()
        for text, *_, elem in self._found:
            char_counts[elem.furniture] += len(text)
        total_chars = char_counts.total()
        for wrapper in {
            elem.furniture for *_, elem in self._found if elem.heading == "h1"
        } - {None}:
            if (
                wrapper.tag not in _BOILERPLATE_TAGS - {"form"}
                and 2 * char_counts[wrapper] > total_chars
            ):
                wrapper.wraps_content = True

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        target_count = self._n_open[tag] - 1
        while self._n_open[tag] > target_count >= 0:
            self._n_open[self._open.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, len(self._open))

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        content_parts = [part for part in parts if not part[1].in_furniture]
        parts = (
            content_parts if any(text.strip() for text, _ in content_parts) else parts
        )
        if block_text := " ".join("".join(text for text, _ in parts).split()):
            link_chars = sum(
                len(" ".join(text.split())) for text, elem in parts if elem.is_link
            )
            first_element = next(elem for text, elem in parts if text.strip())
            self._found.append(
                (
                    block_text,
                    link_chars / len(block_text),
                    self._shared_depth,
                    first_element,
                )
            )
            self._shared_depth = len(self._open)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
    )


def _is_boilerplate(attributes: dict[str, str | None]) -> bool:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    parts = _NAME_PART_RE.findall(_MODIFIER_CLASS_RE.sub("", names)) if names else ()
    return any(part.lower() in _BOILERPLATE_NAMES for part in parts)
