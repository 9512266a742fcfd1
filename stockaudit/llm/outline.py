"""Parse a page's HTML into a tree of layout branches and the text blocks they contain.

Paragraphs, headings and inline markup are assigned to the enclosing branch. Their number varies from
page to page, whereas the branch structure is shared across the pages of a site.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import xxhash

# Markup-based branch classes, from least to most likely to be main content. FURNITURE means boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(-1, 3)

# Tags by their role in text extraction: layout containers, block boundaries, void elements and skipped content.
LAYOUT_TAGS = set(
    "article aside body center div dl footer form header main nav ol section table td ul".split()
)
BLOCK_TAGS = LAYOUT_TAGS | set(
    "address blockquote br caption dd details dialog dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu p pre "
    "summary th tr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title".split()
)
# Maps an open element to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}
# Tags, and keywords in a class, id or role, that indicate boilerplate such as menus, notices, ads and comments.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# On these tags, a boilerplate keyword describes page features or heading style rather than the element's role.
NON_BOILERPLATE_TAGS = set("body h1 h2 h3 h4 h5 h6 html".split())
MENU_LINK_DENSITY = 0.8
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
UNCLOSED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
# Numeric character references too long for Python's int to parse; no code point is that large.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class _Branch:
    parent: int
    tag: str
    label: str
    is_furniture: bool = False
    in_article: bool = False
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False


class _OutlineParser(HTMLParser):
    """Collects ``branches``, parents before children, and ``blocks`` as (branch index, text) pairs."""

    def __init__(self) -> None:
        super().__init__()
        self.branches = [_Branch(-1, "", "")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._in_link = tag == "a" or (self._in_link and tag not in BLOCK_TAGS)
        attributes = {name: value or "" for name, value in attrs}
        identifiers = " ".join(
            attributes[name] for name in ("id", "class", "role") if name in attributes
        )
        words = [word.lower() for word in NAME_WORD_PATTERN.findall(identifiers)]
        check_keywords = tag not in NON_BOILERPLATE_TAGS and not self._open_tags["pre"]
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            check_keywords and not BOILERPLATE_WORDS.isdisjoint(words)
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        is_skipped = tag in SKIPPED_TAGS or is_hidden
        if not (
            tag in BLOCK_TAGS or is_boilerplate or is_skipped or self._open_tags[tag]
        ):
            return
        if tag in BLOCK_TAGS or is_boilerplate:
            self._end_block()
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self.handle_endtag(self._open[-1][0])
        if tag in VOID_TAGS:
            return

        _, branch_idx, is_parent_skipped = self._open[-1]
        if (
            tag == "h1"
            and self.branches[branch_idx].in_article
            and "header" in self.branches[branch_idx].label
        ):
            # Attach the headline to the article even when the rest of its header is boilerplate.
            branch_idx = self.branches[branch_idx].parent
        parent = self.branches[branch_idx]
        parent.has_title |= tag == "h1"
        if (
            is_boilerplate
            or tag == "article"
            or (tag in LAYOUT_TAGS and (words or not parent.in_article))
        ):
            semantic_tag = "main" if attributes.get("role") == "main" else tag
            in_article = parent.in_article or tag == "article"
            parent.children.append(len(self.branches))
            self.branches.append(
                _Branch(
                    branch_idx,
                    semantic_tag,
                    " ".join([tag, *words]),
                    is_boilerplate,
                    in_article,
                )
            )
            branch_idx = parent.children[-1]
        self._open.append((tag, branch_idx, is_parent_skipped or is_skipped))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in BLOCK_TAGS:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        _, branch_idx, is_skipped = self._open[-1]
        if not is_skipped:
            self._pieces.append(data)
            if self._in_link:
                self.branches[branch_idx].link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the page."""
        if not UNCLOSED_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        """Flush the buffered text as a block of the current branch."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            branch_idx = self._open[-1][1]
            self.blocks.append((branch_idx, text))
            self.branches[branch_idx].chars += len(text)
        self._pieces.clear()


def outline(site: str, html: str) -> dict:
    """Parse a page into ``branches`` and ``blocks``, tolerating malformed markup.

    Each branch is a tuple of ``node`` (its id in the site's tree), ``parent`` (its parent's index),
    ``style`` (a hash of its children's layout), ``mark`` (its markup-based class) and ``has_title``.
    """
    parser = _OutlineParser()
    parser.feed(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
    parser.close()
    branches = parser.branches

    node_ids = [_hash(site)] * len(branches)
    styles = []
    for idx, branch in enumerate(branches):
        labels = [branches[child].label for child in branch.children]
        styles.append(_hash("/".join(label for label, _ in groupby(labels))))
        # Siblings with a class or id are identified by label alone. The others are also identified by position.
        seen, totals = Counter(), Counter(labels)
        for child, label in zip(branch.children, labels):
            seen[label] += 1
            position = "" if " " in label else f"{seen[label]} of {totals[label]}"
            node_ids[child] = _hash(f"{node_ids[idx]}/{label}/{position}")
    parents, title_flags = zip(
        *[(branch.parent, branch.has_title) for branch in branches]
    )
    return {
        "branches": list(
            zip(node_ids, parents, styles, _classify_branches(branches), title_flags)
        ),
        "blocks": parser.blocks,
    }


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def _classify_branches(branches: list[_Branch]) -> list[int]:
    """Classify each branch. Boilerplate is detected by markup, high link density, or being outside the main content."""
    subtree_chars = [branch.chars for branch in branches]
    contains_title = [branch.has_title for branch in branches]
    contains_main = [branch.tag == "main" for branch in branches]
    for idx in range(len(branches) - 1, 0, -1):
        parent = branches[idx].parent
        subtree_chars[parent] += subtree_chars[idx]
        contains_title[parent] |= contains_title[idx]
        contains_main[parent] |= contains_main[idx] or (
            branches[idx].tag == "article" and contains_title[idx]
        )

    is_boilerplate = [False] * len(branches)
    for idx, branch in enumerate(branches):
        is_page_wrapper = contains_main[idx] or (
            contains_title[idx] and 2 * subtree_chars[idx] > subtree_chars[0]
        )
        has_boilerplate_markup = branch.is_furniture and not (
            is_page_wrapper and branch.tag not in BOILERPLATE_TAGS - {"form"}
        )
        is_menu = (
            not (branch.in_article or branch.children)
            and branch.link_chars > MENU_LINK_DENSITY * branch.chars
        )
        is_boilerplate[idx] = (
            is_boilerplate[branch.parent] or has_boilerplate_markup or is_menu
        )

    content_chars = [
        0 if flag else branch.chars for branch, flag in zip(branches, is_boilerplate)
    ]
    for tag, mark in (("article", ARTICLE), ("main", MAIN)):
        in_content = [False] * len(branches)
        for idx, branch in enumerate(branches):
            in_content[idx] = not is_boilerplate[idx] and (
                branch.tag == tag or in_content[branch.parent]
            )
        content_branches = [
            branch for branch, flag in zip(branches, in_content) if flag
        ]
        if any(branch.has_title for branch in content_branches) or 3 * sum(
            branch.chars for branch in content_branches
        ) > sum(content_chars):
            return [mark if flag else FURNITURE for flag in in_content]
    return [FURNITURE if flag else UNMARKED for flag in is_boilerplate]
