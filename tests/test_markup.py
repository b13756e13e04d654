from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from offermill import shop
from offermill.functions.markup import Selector, has_match, select_values
from tests.helpers import table, collect_tuples

LINK_SELECTOR = Selector(("a",), attribute="href")


def assert_selected_values(spark, selector, expected):
    pages = table(spark, [(html,) for html in expected], "html string")
    assert (
        dict(
            collect_tuples(
                pages.select("html", select_values(col("html"), selector)[0])
            )
        )
        == expected
    )


def test_attribute_parsing_matches_browser_behavior(spark):
    expected = {
        "<A HREF=/a/b>": ["/a/b"],
        "<a title='x > y' href = ' /a '>": [" /a "],
        '<a data-href="/no" href="/first" href="/second">': ["/first"],
        '<a title="href=/no"href="/a"/>': ["/a"],
        "<a href><a href=''><a>": ["", ""],
        '<a href="/a&amp;b&#10;&eacute;&#x41;">': ["/a&b\néA"],
        '<a href="/a?x=1&copy=2&region&notanentity;&copy">': [
            "/a?x=1&copy=2&region&notanentity;©"
        ],
        '<a href="/whole"><a href="/cut': ["/whole"],
        f"<a href=&#{'0' * 5000}65;&#{'9' * 5000};>": ["A\N{REPLACEMENT CHARACTER}"],
        None: [],
    }
    assert_selected_values(spark, LINK_SELECTOR, expected)


def test_ignores_tags_inside_comments_and_text_only_elements(spark):
    link = "<a href=/a>"
    expected = {
        f"<!-- {link} -->": [],
        f"<!-- > {link}": [],
        f"<!-->{link}": ["/a"],
        f"<![endif]>{link}": ["/a"],
        f"<script>'</scripts>{link}'</SCRIPT >{link}": ["/a"],
        f"<script/>{link}": [],
        f"<title>{link}</title><textarea>{link}</textarea><style>{link}</style>": [],
        f"<p title='{link}'>1 < 2 {link}": ["/a"],
    }
    assert_selected_values(spark, LINK_SELECTOR, expected)


def test_unclosed_elements_are_closed_implicitly(spark):
    expected = {
        "<div><ul><li><ul><li><a href=1>x<li><a href=2></a></ul></ul></div><a href=3>": [
            "1",
            "2",
        ],
        "<div><p>Menu<ul><li><p>Garden<ul><li><br><a href=1><a href=2>": ["1", "2"],
        "<div><ul><li>a<li><a href=no></a><ul></li></span><li><a href=1>": ["1"],
        "<div><ul><li><ul><li><span><a href=no></a></span><a href=1>": ["1"],
        "<div><nav><ul><li><ul><li><a href=no>": [],
        "<div></body></html><ul><li><ul><li><a href=1>": ["1"],
    }
    assert_selected_values(spark, shop.GROUP_LINK_SELECTOR, expected)


def test_script_content_is_extracted_verbatim(spark):
    listing = "<div id=fragment-listing>"
    expected = {
        f"{listing}<script> a&amp;</div>\r\n</script><script></script>": [
            " a&amp;</div>\r\n"
        ],
        f"{listing}<div><script>deep</script></div><img><script>b</script>": ["b"],
        f"{listing}</div><script>after</script>": [],
        f"{listing}<script>cut off": ["cut off"],
        "<div id=Fragment-Listing><script>a</script>": [],
    }
    assert_selected_values(spark, shop.PAYLOAD_SCRIPT_SELECTOR, expected)


def test_foreign_elements_and_misplaced_tags_do_not_affect_later_matches(spark):
    fragments = [
        '<svg class="i"/>',
        "<math/>",
        "<svg><title/></svg>",
        "<svg><g/><style/><a/></svg>",
    ]
    fragments += [
        "<h1>T</h2>",
        "<button><p>x</button>",
        "<button>a<button>b</button>",
        "<td>",
        "<tr><th>",
    ]
    menu = "<div><ul><li><ul><li>"
    listing = "<div id=fragment-listing>"
    assert_selected_values(
        spark,
        shop.GROUP_LINK_SELECTOR,
        {f'{menu}{tags}<a href="/g">': ["/g"] for tags in fragments},
    )
    assert_selected_values(
        spark,
        shop.PAYLOAD_SCRIPT_SELECTOR,
        {f"{listing}{tags}<script>a</script>": ["a"] for tags in fragments},
    )
    expected_notices = {
        f'{tags}<div class="products-no-results">': ["products-no-results"]
        for tags in fragments
    }
    assert_selected_values(spark, shop.NO_RESULTS_SELECTOR, expected_notices)


def test_misnested_formatting_elements_do_not_affect_later_matches(spark):
    misnested = [
        "<a href=x><div>y</a></div>",
        "<b><p>x</b></p>",
        "<b><i><p>x</b></i></p>",
    ]
    misnested += ["<em><span><div><p>x</em></div>", "<a><div><a>x</a></div>"]
    listing = "<div id=fragment-listing>"
    expected = {f"{listing}{tags}<script>a</script>": ["a"] for tags in misnested}
    expected |= {
        f"<b>{listing}</b><script>a</script></div><script>after</script>": ["a"],
        f"{listing}<b><div></b><script>deep</script>": [],
        f"{listing}<b><table><tr><td></b></table><script>in bold</script>": [],
        f"{listing}<span><div></span></div><script>in the span</script>": [],
    }
    assert_selected_values(spark, shop.PAYLOAD_SCRIPT_SELECTOR, expected)
    expected_links = {
        "<div><ul><li><ul><li><b><p>x</b></p><a href=1>": ["1"],
        "<div><ul><li><a href=top><ul></a><li><a href=1>": ["1"],
        "<div><ul><li><a href=top><ul><li><a href=1>": ["1"],
    }
    assert_selected_values(spark, shop.GROUP_LINK_SELECTOR, expected_links)


def test_self_closing_slash_is_ignored_on_non_void_html_elements(spark):
    listing = "<div id=fragment-listing>"
    expected = {
        f"{listing}<span/><script>inside</script>": [],
        f"{listing}<script/><b>a</script><script>b</script>": ["<b>a", "b"],
        f"{listing}<script title='/>'><b>a</SCRIPT>": ["<b>a"],
    }
    assert_selected_values(spark, shop.PAYLOAD_SCRIPT_SELECTOR, expected)


def test_text_selectors_return_decoded_direct_text_nodes(spark):
    assert_selected_values(
        spark, Selector(("title",)), {"<title> a &lt; <b> </title>": [" a < <b> "]}
    )
    expected_cells = {
        "<table><tr><td>1<b>bold</b>&amp;<td>2<tr><td>3</table>4": ["1", "&", "2", "3"]
    }
    assert_selected_values(spark, Selector(("tr", "td")), expected_cells)


def test_has_match_prefilter_has_no_false_negatives(spark):
    expected = {
        '<div class="products-no-results">': True,
        '<div class="products&#x2D;no-result&#0115">': True,
        '<div class="products-no-results wide">': False,
        '<span class="products-no-results">': False,
        "<div>l&#39;atelier</div>": False,
        None: False,
    }
    pages = table(spark, [(html,) for html in expected], "html string")
    actual = pages.select("html", has_match(col("html"), shop.NO_RESULTS_SELECTOR))
    assert dict(collect_tuples(actual)) == expected


def test_tolerates_invalid_utf8_bytes(spark):
    pages = table(spark, [(b"\xff<a href=/a>",)], "html binary")
    assert collect_tuples(
        pages.select(select_values(col("html").cast("string"), LINK_SELECTOR))
    ) == [([["/a"]],)]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text("<>/!-=\"' &#;apli9x"), min_size=100))
def test_select_values_does_not_fail_on_arbitrary_text(spark, pages):
    df = table(spark, [(page,) for page in pages], "html string")
    matches = df.select(select_values(col("html"), LINK_SELECTOR, Selector(("p",))))
    assert len(collect_tuples(matches)) == len(pages)
