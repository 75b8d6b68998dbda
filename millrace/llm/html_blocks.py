"""Parse a web page into a flat list of text blocks in a single pass, tolerating malformed HTML."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, takewhile
from typing import NamedTuple

BLOCKS_SCHEMA = """array<struct<text: string, n_words: int, link_density: double, tag: string, is_aside: boolean,
    content_mark: int, title_share: double, in_densest: boolean, under_headline: boolean, box_share: double,
    run_share: double, breaks_since_headline: int, is_headline: boolean>>"""

# Standard HTML elements, grouped by how they affect text flow.
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_ASIDE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = _ASIDE_TAGS | frozenset(
    "article body center div main section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OTHER_BLOCK_TAGS = "address blockquote caption dd details dl dt fieldset figcaption figure hr legend li ol p pre summary"
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(f"{_OTHER_BLOCK_TAGS} table th tr ul".split())
)
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICIT_END_TAGS |= {"tr": ("td", "th", "tr")}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?<!/)>(?P<inside>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    |(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element but do not identify its role.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:has|no|with|without|tag|category)[-_][\w-]*+"
)
# Keep at most 8 digits: longer values are outside the Unicode range anyway, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Keywords in class, id and role attributes that identify user comments, ads, other boilerplate and the article.
_COMMENT_NAMES = frozenset(
    "comment comments commentlist discussion disqus feedback replies reply respond responses".split()
)
_ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
_ASIDE_NAMES = frozenset("""
    alert aside banner breadcrumb breadcrumbs byline complementary consent contentinfo cookie cookies copyright dialog
    disclaimer foot footer form gdpr header legal login masthead menu meta modal nav navbar navigation newsletter
    notice pager pagination popular popup promo recommended related search share sharing side sidebar signup skip
    social sponsor subscribe tags teaser toolbar topbar trending widget
    """.split()).union(_COMMENT_NAMES, _ADVERT_NAMES)
# Headings that start a comment section, in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*+(readers?'? |leave a )?(comments?|replies|reply|kommentare?|commentaires?|comentarios?)[\d\W]*+",
    re.I,
)
# Captions above ads or related-article lists, and prefixes of single related links, in the same languages.
_CAPTION = re.compile(
    r"""\W*+(advert(isement)?|sponsored(\ content)?|anzeige|werbung|publicité|publicidad
    |(related|more|recommended)\ (articles|posts|stories)|you\ (may|might)\ also\ like|mehr\ zum\ thema
    |ähnliche\ (artikel|beiträge)|sur\ le\ même\ sujet|(artículos|noticias)\ relacionad[ao]s)\W*+""",
    re.IGNORECASE | re.VERBOSE,
)
_RELATED_LINK_PREFIX = re.compile(
    r"(read (also|more)|related|lesen sie auch|(à )?lire aussi|lee también) ?:",
    re.IGNORECASE,
)
_PERMALINK_SYMBOLS = frozenset("#§¶🔗")
_CONTENT_NAME_SCORES = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
_SENTENCE_WORDS = 15


@dataclass(slots=True, eq=False)
class _Box:
    """A container element spanning the blocks from ``start`` to ``stop`` (exclusive).

    ``may_wrap`` marks a form, or an element named like "sidebar-layout", that may be a page wrapper, not an aside.
    If only its id marks it as an aside, ``anchor`` holds the id's words, as the id may just be a slug of its heading.
    """

    parent: "_Box | None"
    start: int
    stop: int = 0
    may_wrap: bool = False
    holds_content: bool = False
    anchor: tuple[str, ...] = ()
    outer_aside: "_Box | None" = None


@dataclass(slots=True)
class _OpenElement:
    """An element that has not been closed yet, with the state inherited from its ancestors."""

    tag: str
    block_tag: str
    box: _Box
    aside: _Box | None = None
    article: _Box | None = None
    content_mark: int = 0
    is_link: bool = False
    is_advert: bool = False
    is_unread: bool = False


class _ElementAttributes(NamedTuple):
    """Parsed attributes: class, role and itemprop words (``names``), id words (``anchor``) and href (``target``)."""

    names: frozenset[str] = frozenset()
    anchor: tuple[str, ...] = ()
    is_hidden: bool = False
    target: str | None = None


def _split_name_words(label: str) -> tuple[str, ...]:
    return (
        tuple(map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", label))))
        if label
        else ()
    )


def _parse_attributes(attributes: str) -> _ElementAttributes:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = {
        word
        for name in ("class", "role", "itemprop")
        if name in values
        for word in _split_name_words(values[name])
    }
    if (
        "data-ad-slot" in values
        or values.get("aria-label", "").lower() in _ADVERT_NAMES
    ):
        names.add("advert")
    # Treat aria-hidden as an aside, not as hidden: a page with an open dialog sets it on all of its content.
    if values.get("aria-hidden") == "true":
        names.add("aside")
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _ElementAttributes(
        frozenset(names),
        _split_name_words(values.get("id", "")),
        is_hidden,
        values.get("href"),
    )


class _ParsedPage:
    """A page's ``title`` and ``blocks``, where each block is a (text, link density, enclosing element) tuple."""

    def __init__(self, source: str) -> None:
        self.title, self.blocks = "", []
        self._stack = [_OpenElement("", "", _Box(None, 0))]
        self._open = Counter()
        self._pieces = []
        self._n_linked = 0
        self._holder = None
        self._after_break = False
        offset = 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[offset : markup.start()])
            offset = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), bool(markup["slash"]), markup["attributes"]
                )
            elif not self.title and (markup["raw"] or "").lower() == "title":
                self.title = " ".join(_decode_entities(markup["inside"]).split())
        self._add_text(source[offset:])
        self._end_block()
        for element in self._stack:
            element.box.stop = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if not text or (element := self._stack[-1]).is_unread or element.is_advert:
            return
        visible_text = (text := _decode_entities(text)).strip()
        if (
            visible_text in _PERMALINK_SYMBOLS
            and element.tag == "a"
            and element.block_tag in _HEADING_TAGS
        ):
            return
        self._pieces.append(text)
        if visible_text:
            self._holder, self._after_break = self._holder or element, False
            self._n_linked += element.is_link and sum(map(len, text.split()))

    def _admit_chapter(self, heading: str) -> None:
        """Stop treating a section as an aside if its id, such as "legal-questions", is just a slug of its heading."""
        box = self._holder.aside
        if (
            box
            and box.start == len(self.blocks)
            and box.anchor
            and box.anchor == _split_name_words(heading)
        ):
            for element in (
                *takewhile(lambda inner: inner.aside is box, reversed(self._stack)),
                self._holder,
            ):
                element.aside = box.outer_aside

    def _end_block(self) -> None:
        if self._holder:
            words = "".join(self._pieces).split()
            text = " ".join(words)
            if self._holder.block_tag in _HEADING_TAGS:
                self._admit_chapter(text)
            self.blocks.append(
                (text, self._n_linked / (len(text) - len(words) + 1), self._holder)
            )
        self._pieces, self._n_linked, self._holder = [], 0, None

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.box is not self._stack[-1].box:
                self._end_block()
                element.box.stop = len(self.blocks)
            if element.tag == tag:
                return

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Handle a start or end tag. A single ``<br>`` counts as whitespace, and two in a row end the block."""
        if not self._stack[-1].is_unread and (
            tag in _BLOCK_TAGS or (tag == "br" and self._after_break)
        ):
            self._end_block()
        if tag == "br":
            self._add_text(" ")
            self._after_break = True
        elif is_end_tag:
            enclosing_tag = self._stack[-1].block_tag
            self._close(
                enclosing_tag
                if tag in _HEADING_TAGS and enclosing_tag in _HEADING_TAGS
                else tag
            )
        elif tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _SKIPPED_TAGS
        ):
            tags_to_close = (
                ("p", *_IMPLICIT_END_TAGS.get(tag, ())) if tag in _BLOCK_TAGS else ()
            )
            while self._stack[-1].block_tag in tags_to_close:
                self._close(self._stack[-1].block_tag)
            if tag == "a":
                self._close(tag)
            self._stack.append(self._opened(tag, attributes))
            self._open[tag] += 1

    def _opened(self, tag: str, attributes: str) -> _OpenElement:
        """A heading's link to itself is none. A link or an inline advert that was left open ends at an article."""
        parent = self._stack[-1]
        attrs = _parse_attributes(attributes) if attributes else _ElementAttributes()
        element = _OpenElement(
            tag,
            parent.block_tag,
            parent.box,
            parent.aside,
            parent.article,
            parent.content_mark,
        )
        is_link = attrs.target is not None and not (
            parent.block_tag in _HEADING_TAGS and attrs.target[:1] == "#"
        )
        inherits = tag not in ("article", "main")
        element.is_link, element.is_advert = (
            is_link or (inherits and parent.is_link),
            inherits and parent.is_advert,
        )
        element.is_unread = parent.is_unread or attrs.is_hidden or tag in _SKIPPED_TAGS
        if tag in _BLOCK_TAGS:
            element.block_tag = tag
            self._place(element, _ElementAttributes() if tag == "body" else attrs)
        elif not attrs.names.isdisjoint(_ADVERT_NAMES):
            element.is_advert = True
        return element

    def _place(self, element: _OpenElement, attrs: _ElementAttributes) -> None:
        """Assign a new ``_Box`` to a block element that is a container or has an aside keyword."""
        tag, parent = element.tag, self._stack[-1]
        names = attrs.names.union([tag], () if tag in _HEADING_TAGS else attrs.anchor)
        content_score = max(_CONTENT_NAME_SCORES.get(name, 0) for name in names)
        aside_hints = names & _ASIDE_NAMES
        in_article = parent.content_mark == 2 or self._open["main"]
        # Unlike a site header, an article header contains the headline. Page builders label article sections "widget".
        if in_article:
            aside_hints -= {"header", "widget"}
        elif content_score == 2 or (parent.content_mark and "page" in names):
            aside_hints -= {"header"}
        if tag not in _CONTAINER_TAGS and not aside_hints:
            return
        may_wrap = (
            tag == "form" or tag not in _ASIDE_TAGS
        ) and not aside_hints & _COMMENT_NAMES
        element.box = box = _Box(
            parent.box, len(self.blocks), may_wrap=may_wrap, outer_aside=parent.aside
        )
        if (
            may_wrap
            and in_article
            and aside_hints.isdisjoint(attrs.names)
            and not aside_hints.issuperset(attrs.anchor)
        ):
            box.anchor = attrs.anchor
        element.aside = box if aside_hints else parent.aside
        element.article = box if tag == "article" else parent.article
        element.content_mark = max(content_score, parent.content_mark)
        if content_score and parent.aside:
            parent.aside.holds_content = True


def _decode_entities(text: str) -> str:
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _title_match_ratio(title: str, heading: str) -> float:
    return (
        len(heading) / len(title)
        if title.startswith(heading) or title.endswith(heading)
        else 0.0
    )


def _sum_by_key(keys: list, sizes: list[float]) -> Counter:
    totals = Counter()
    for key, size in zip(keys, sizes, strict=True):
        totals[key] += size
    return totals


def _mask_aside_sizes(aside_flags: list[bool], sizes: list[float]) -> list[float]:
    return [
        0 if is_aside else size
        for is_aside, size in zip(aside_flags, sizes, strict=True)
    ]


def _find_group_container(box: _Box) -> _Box:
    """Return the innermost container with more than one block, starting at ``box``."""
    while box.parent and box.stop - box.start < 2:
        box = box.parent
    return box


def _flag_asides(elements: list[_OpenElement], cum_words: list[float]) -> list[bool]:
    """Flag blocks inside an element marked as an aside, unless that element wraps the article itself."""
    cum_headlines = list(
        accumulate((element.block_tag == "h1" for element in elements), initial=0)
    )
    non_aside_indices = [i for i, element in enumerate(elements) if not element.aside]
    has_prose = any(
        cum_words[i + 1] - cum_words[i] >= _SENTENCE_WORDS for i in non_aside_indices
    )
    has_main_h1 = any(
        elements[i].block_tag == "h1" and (has_prose or elements[i].content_mark)
        for i in non_aside_indices
    )

    def wraps_article(box: _Box) -> bool:
        has_most_words = (
            2 * (cum_words[box.stop] - cum_words[box.start]) > cum_words[-1]
        )
        has_headline = cum_headlines[box.stop] > cum_headlines[box.start]
        return (
            has_most_words
            and not has_main_h1
            and (has_headline or (box.may_wrap and box.holds_content))
        )

    return [
        element.aside is not None and not wraps_article(element.aside)
        for element in elements
    ]


def _flag_comment_sections(
    texts: list[str], tags: list[str], groups: list[_Box]
) -> Iterator[bool]:
    """Flag blocks from a comments heading to the end of its container or the next heading of equal or higher rank."""
    stop, heading_tag = 0, ""
    for i, tag in enumerate(tags):
        if tag in _HEADING_TAGS and (i >= stop or tag <= heading_tag):
            starts_comments = tag != "h1" and _COMMENTS_HEADING.fullmatch(texts[i])
            stop = groups[i].stop if starts_comments else 0
            heading_tag = tag
        yield i < stop


def _flag_promo_blocks(
    texts: list[str],
    link_densities: list[float],
    groups: list[_Box],
    cum_words: list[float],
) -> Iterator[bool]:
    """Flag related links, captions such as "Advertisement", and small containers that start with such a caption."""
    stop = 0
    for i, (text, density, group) in enumerate(
        zip(texts, link_densities, groups, strict=True)
    ):
        if _CAPTION.fullmatch(text):
            starts_small_group = (
                group.start == i
                and 3 * (cum_words[group.stop] - cum_words[i]) < cum_words[-1]
            )
            stop = max(stop, group.stop if starts_small_group else i + 1)
        yield i < stop or (density > 0.5 and bool(_RELATED_LINK_PREFIX.match(text)))


def _flag_other_articles(
    elements: list[_OpenElement], unlinked_words: list[float], headline_range: range
) -> list[bool]:
    """Flag blocks in other ``article`` elements as comments or teasers if the headline's article contains prose."""
    main_article = elements[headline_range.start].article if headline_range else None
    has_prose = main_article and any(
        elements[i].article is main_article and unlinked_words[i] >= _SENTENCE_WORDS
        for i in headline_range[1:]
    )
    return [
        bool(has_prose) and element.article not in (None, main_article)
        for element in elements
    ]


def _find_headline_range(
    tags: list[str],
    title_shares: list[float],
    aside_flags: list[bool],
    groups: list[_Box],
    cum_words: list[float],
) -> range:
    """Return the block range from the most likely headline to the end of the smallest container with text after it.

    A headline is an h1 or a heading that matches the page title. Unlike a site name, it is directly followed by
    text, either in the same container or in one with a common parent that does not span the whole page.
    """
    min_words = min(cum_words[-1] / 16, _SENTENCE_WORDS)

    def get_scope(index: int) -> _Box:
        group = groups[index]
        lacks_text = cum_words[group.stop] - cum_words[index + 1] < min_words
        return (
            group.parent
            if lacks_text
            and group.parent
            and group.parent.stop - group.parent.start < len(tags)
            else group
        )

    def count_words_below(index: int) -> float:
        following_indices = [
            j
            for j in range(index + 1, get_scope(index).stop)[:30]
            if not aside_flags[j]
        ]
        return sum(cum_words[j + 1] - cum_words[j] for j in following_indices[:3])

    candidate_scores = {
        i: title_shares[i] + (tag == "h1") + min(count_words_below(i) / 30, 1)
        for i, tag in enumerate(tags)
        if (tag == "h1" or title_shares[i])
        and not aside_flags[i]
        and count_words_below(i) > min_words
    }
    headline_index = max(
        reversed(candidate_scores), key=candidate_scores.get, default=None
    )
    return (
        range(0)
        if headline_index is None
        else range(headline_index, get_scope(headline_index).stop)
    )


def _find_densest_container(
    group_weights: Counter, headline_range: range, n_blocks: int
) -> _Box:
    """Return the container with the highest weighted word count.

    Each group also contributes part of its score to its parent, unless the parent spans the whole page.
    """
    scores = Counter()
    for group, weight in group_weights.items():
        scores[group] += (
            score := weight * (4 if group.stop - 1 in headline_range else 1)
        )
        if group.parent and group.parent.stop - group.parent.start < n_blocks:
            scores[group.parent] += score * min(weight / 150, 0.75)
    return max(scores, key=scores.get)


def extract_text_blocks(source: str) -> list[tuple]:
    """Return a page's text blocks in document order, as tuples matching ``BLOCKS_SCHEMA``.

    - ``text``: the text with entities decoded and whitespace collapsed. Scripts, styles, controls and hidden elements
      are skipped. ``n_words`` counts at least one word per twelve characters, for languages written without spaces.
    - ``link_density``, ``tag``: the fraction of the block's characters inside links, and its block-level tag.
    - ``is_aside``, ``content_mark``: whether it is marked as boilerplate, and as main content (1) or an article (2).
    - ``title_share``: for headings, the fraction of the page title that the text matches.
    - ``in_densest``, ``under_headline``: whether it is in the container with the most unlinked words,
      and in the section that starts at the headline. Words in that section are weighted four times.
    - ``box_share``, ``run_share``: the fraction of all unlinked, non-aside words that is in the block's group,
      and in its run. A new run starts at each switch between text and link blocks, and when the group changes.
    - ``breaks_since_headline``, ``is_headline``: the offset of its run from the headline's run (negative if it
      comes earlier), and whether the block is the headline.
    """
    page = _ParsedPage(source)
    if not page.blocks:
        return []
    texts, link_densities, elements = zip(*page.blocks, strict=True)
    word_counts = [max(text.count(" ") + 1, len(text) // 12) for text in texts]
    unlinked_words = [
        n_words * (1 - density)
        for n_words, density in zip(word_counts, link_densities, strict=True)
    ]
    tags = [element.block_tag for element in elements]
    groups = [_find_group_container(element.box) for element in elements]
    cum_words = list(accumulate(unlinked_words, initial=0))
    promo_flags = _flag_promo_blocks(texts, link_densities, groups, cum_words)
    comment_flags = _flag_comment_sections(texts, tags, groups)
    aside_flags = list(
        map(max, _flag_asides(elements, cum_words), promo_flags, comment_flags)
    )
    unlinked_words = _mask_aside_sizes(aside_flags, unlinked_words)
    title_shares = [
        _title_match_ratio(page.title, text) if tag in _HEADING_TAGS else 0.0
        for text, tag in zip(texts, tags)
    ]
    headline_range = _find_headline_range(
        tags,
        title_shares,
        aside_flags,
        groups,
        list(accumulate(unlinked_words, initial=0)),
    )
    aside_flags = list(
        map(
            max,
            aside_flags,
            _flag_other_articles(elements, unlinked_words, headline_range),
        )
    )
    unlinked_words = _mask_aside_sizes(aside_flags, unlinked_words)
    total_words = sum(unlinked_words) or 1
    group_weights = _sum_by_key(groups, unlinked_words)
    densest = _find_densest_container(group_weights, headline_range, len(tags))
    run_keys = [
        (group, density > 0.75)
        for group, density in zip(groups, link_densities, strict=True)
    ]
    run_ids = list(
        accumulate((key != next_key for key, next_key in pairwise(run_keys)), initial=0)
    )
    run_weights = _sum_by_key(run_ids, unlinked_words)
    return [
        (
            *block,
            elements[i].content_mark,
            title_shares[i],
            densest.start <= i < densest.stop,
            i in headline_range,
            group_weights[groups[i]] / total_words,
            run_weights[run_ids[i]] / total_words,
            run_ids[i]
            - run_ids[headline_range.start if headline_range else densest.start],
            i in headline_range[:1],
        )
        for i, block in enumerate(
            zip(texts, word_counts, link_densities, tags, aside_flags, strict=True)
        )
    ]
