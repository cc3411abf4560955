"""Classify HTML elements by tag and by conventional class and id names."""

import re
from collections.abc import Iterable, Mapping

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Body text elements, as opposed to layout containers. Bare text nodes have an empty tag.
TEXT_BLOCK_TAGS = HEADING_TAGS | {"", *"blockquote dl figure ol p pre ul".split()}
BLOCK_TAGS = (TEXT_BLOCK_TAGS - {""}) | set(
    "address article aside br caption center dd details dialog div dt fieldset figcaption footer"
    " form header hgroup hr li main menu nav section summary table tbody td tfoot th thead"
    " tr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
UNPARSED_TAGS = "iframe noscript script style template textarea title".split()
# Void elements and elements that occur once per document.
NO_NODE_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps elements whose end tag may be omitted to the start tags that implicitly close them.
CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Element roles. FURNITURE is definite boilerplate; a SUSPECT element may instead wrap the content.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
SUSPECT = "suspect"
NON_CONTENT_ROLES = frozenset([HEADER, FURNITURE, SUSPECT])

# Prefixes of classes that describe a state or a topic rather than the element itself.
STATE_PREFIXES = (
    "active",
    "category-",
    "current",
    "has-",
    "is-",
    "no-",
    "tag-",
    "with-",
)

_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs"
    " comment comments consent cookie cookies copyright disqus footer gdpr login masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo recommended"
    " related replies reply share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def infer_role(tag: str, names: Iterable[str], attributes: Mapping[str, str]) -> str:
    """Infer an element's role from its tag, id, classes and other attributes."""
    aria_role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return FURNITURE
    if MAIN in (tag, aria_role):
        return MAIN
    tokens = {token.lower() for name in names for token in _NAME_TOKEN.findall(name)}
    if tag == "form" or tokens & _BOILERPLATE_WORDS:
        return SUSPECT
    if tag in BLOCK_TAGS - HEADING_TAGS and HEADER in (tag, *tokens):
        return HEADER
    return ARTICLE if ARTICLE in (tag, aria_role) else ""
