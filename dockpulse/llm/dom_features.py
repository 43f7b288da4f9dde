"""Language-independent DOM node features for the content extraction model."""

import re
from collections import Counter

from dockpulse.llm.dom import TEXT_TAG, Node

# Keywords commonly found in the class, id or role of each page section.
_SECTION_KEYWORDS = {
    "article": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tags toc",
    "frame": "banner contentinfo copyright foot footer head header legal masthead topbar",
    "side": "aside complementary popular rail recommended related side sidebar teaser widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement advertising promo sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion replies reply respond responses thread",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in _SECTION_KEYWORDS.items()
    for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header nav".split())
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


def extract_node_features(nodes: list[Node]) -> list[list[str]]:
    """Return the names of the active features for each node."""
    page_stats = _PageStats(nodes)
    previous_tag_by_parent = {}
    features = []
    for index, node in enumerate(nodes):
        features.append(
            page_stats.describe(index, previous_tag_by_parent.get(node.parent))
        )
        if page_stats.chars[index]:
            previous_tag_by_parent[node.parent] = node.tag
    return features


class _PageStats:
    """Subtree totals for each node, and the two reference nodes used for positional features.

    Attributes:
        own_prose: The non-link character count of a node's paragraphs, excluding nested containers.
        last: The index of the last node in each subtree.
        marked: Whether a node is within an element whose tag or name suggests boilerplate.
        title: The index of the longest ``<h1>``, or -1 if there is none.
        densest: The index of the node with the highest ``own_prose``, down-weighting marked nodes.
    """

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.chars = [len(node.text) for node in nodes]
        self.linked = [node.linked for node in nodes]
        self.blocks = [int(node.tag == TEXT_TAG) for node in nodes]
        self.controls = [node.controls for node in nodes]
        self.own_prose = [len(node.text) - node.linked for node in nodes]
        self.last = list(range(len(nodes)))
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            for totals in (self.chars, self.linked, self.blocks, self.controls):
                totals[parent] += totals[index]
            if _classify_tag(nodes[index].tag) != "container":
                self.own_prose[parent] += self.own_prose[index]
            self.last[parent] = max(self.last[parent], self.last[index])

        headings = [index for index, node in enumerate(nodes) if node.tag == "h1"]
        self.title = max(headings, key=self.own_prose.__getitem__, default=-1)
        self.twins = Counter((node.parent, node.tag, node.names) for node in nodes)
        self.parts = [
            _match_sections(node.names) if node.names else [] for node in nodes
        ]
        self.marked = []
        for index, (node, sections) in enumerate(zip(nodes, self.parts)):
            likely_boilerplate = node.tag in _BOILERPLATE_TAGS or any(
                section != "article" for section in sections
            )
            likely_boilerplate &= not index <= self.title <= self.last[index]
            self.marked.append(
                likely_boilerplate or index > 0 and self.marked[node.parent]
            )
        scores = [
            n_chars / (1 + 30 * is_marked)
            for n_chars, is_marked in zip(self.own_prose, self.marked)
        ]
        self.densest = scores.index(max(scores))

    def describe(self, index: int, previous_tag: str | None) -> list[str]:
        node = self.nodes[index]
        n_chars = self.chars[index]
        n_link_chars = self.linked[index]
        node_type = _classify_tag(node.tag)
        is_marked = self.marked[index]
        title_relation = self._relation(index, self.title)
        densest_relation = self._relation(index, self.densest)
        features = [
            f"tag {node.tag}",
            f"{node_type} in {self.nodes[node.parent].tag if index else None}",
            f"{node_type} follows {previous_tag}",
            f"{node_type} size {n_chars.bit_length()}",
            f"{node_type} linked {(4 * n_link_chars + n_chars - 1) // max(n_chars, 1)}",
            f"{node_type} marked {is_marked}",
            f"{node_type} title {title_relation}",
            f"{node_type} title {title_relation} densest {densest_relation} marked {is_marked}",
            *(
                f"named {section} {title_relation == 'holds'}"
                for section in self.parts[index]
            ),
        ]
        if n_chars == self.chars[0]:
            features.append(f"all of the page in {node.tag}")
        if node_type == "text":
            features.append(f"sentence {node.text.endswith(_SENTENCE_ENDS)}")
        if node_type == "container":
            page_share_bucket = (
                5 * (n_chars - n_link_chars) // max(self.chars[0] - self.linked[0], 1)
            )
            own_prose_bucket = 4 * self.own_prose[index] // max(n_chars, 1)
            features += [
                f"share {page_share_bucket} title {title_relation}",
                f"own {own_prose_bucket} blocks {self.blocks[index].bit_length()}",
                f"twins {min(self.twins[node.parent, node.tag, node.names], 3)} {node.tag}",
                f"controls {bool(self.controls[index])} title {title_relation}",
            ]
        return features

    def _relation(self, index: int, reference_index: int) -> str:
        if reference_index < 0:
            return "none"
        if index <= reference_index <= self.last[index]:
            return "is" if index == reference_index else "holds"
        if index < reference_index:
            position = "before"
        else:
            position = "within" if index <= self.last[reference_index] else "after"
        parent = self.nodes[index].parent
        return (
            f"just {position}"
            if parent <= reference_index <= self.last[parent]
            else position
        )


def _classify_tag(tag: str) -> str:
    return (
        "text"
        if tag == TEXT_TAG
        else "paragraph" if tag in _PARAGRAPH_TAGS else "container"
    )


def _match_sections(names: str) -> list[str]:
    words = (word.lower() for word in _NAME_TOKEN_PATTERN.findall(names))
    return sorted(
        {_SECTION_BY_KEYWORD[word] for word in words if word in _SECTION_BY_KEYWORD}
    )
