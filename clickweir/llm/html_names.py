"""Keywords and helpers for classifying HTML elements by tag, id, class and heading text."""

import re

# Tags, and keywords in ids, classes and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate markers that also appear on full-page wrappers, as in "content-sidebar-wrap".
LAYOUT_MARKERS = frozenset("form menu side sidebar".split())
# Keywords that indicate the article itself or its container.
STORY_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = STORY_WORDS | {"content", "main"}
# Headings that start a boilerplate section.
BOILERPLATE_CAPTION = re.compile(
    r"(\d+ )?(reader |user )?(comments?|replies)( \(\d+\))?|\d+ responses?|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement|sponsored( content| links)?",
    re.IGNORECASE,
)

# Prefixes and suffixes of modifier and state classes, as in "has-ads" or "comments-open".
_DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())
_STATE_WORDS = frozenset("closed disabled enabled free open".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def spelled_words(name: str) -> list[str]:
    """Split a name into lowercase words at punctuation and camelCase boundaries."""
    return [word.lower() for word in _NAME_WORD.findall(name)]


def extract_name_words(names: str) -> frozenset[str]:
    """Return the words in the space-separated names, skipping modifier and state classes."""
    tokenized = filter(None, map(spelled_words, names.split()))
    filtered = (
        words
        for words in tokenized
        if words[0] not in _DESCRIPTIVE_WORDS and words[-1] not in _STATE_WORDS
    )
    return frozenset().union(*filtered)
