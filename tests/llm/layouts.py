"""Hand-written synthetic HTML page templates. In each, {0} is the headline and {1} to {3} are the paragraphs."""

MAIN_BLOCKS = [
    "Harbour reopens after the storm",
    "The harbour reopened on Monday after a week of repairs to the outer wall, which the storm broke in two places.",
    "Fishing crews said they had lost about a third of the season, and asked the council to waive the mooring fees.",
    "A decision is expected next month, when the engineers will also report on the state of the old lighthouse pier.",
]

_MENU = (
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul></nav>"
)
_FOOTER = "<footer>Copyright Harbour Post. All rights reserved.</footer>"
_PARAGRAPHS_TEMPLATE = "<p>{1}</p><p>{2}</p><p>{3}</p>"
_ARTICLE_TEMPLATE = "<h1>{0}</h1>" + _PARAGRAPHS_TEMPLATE
_COMMENT_TEXTS = [
    "I was there and it was not that bad at all, believe me, the wall held for hours.",
    "Great article, thanks!",
]
_COMMENTS_HTML = "".join(
    f"<div><b>Reader {number}</b><p>{comment}</p></div>"
    for number, comment in enumerate(_COMMENT_TEXTS)
)
_LINKS = "<ul><li><a href='/a'>Ten piers to see</a></li><li><a href='/b'>How tides work</a></li></ul>"
_NEWSLETTER_PROMO = "Get the best of the coast in your inbox every morning, free of charge and without any obligation."

# Main content with boilerplate-like class names or ids, and comment sections with non-obvious class names.
MISLEADING_LAYOUTS = [
    _MENU + page + _FOOTER
    for page in [
        f"<div class='site right-sidebar'><article>{_ARTICLE_TEMPLATE}</article></div>",
        f"<div class='page sticky-header'><article>{_ARTICLE_TEMPLATE}</article></div>",
        f"<div class='site right-sidebar'><div>{_ARTICLE_TEMPLATE}</div><div class='sidebar'><p>{_NEWSLETTER_PROMO}</p></div></div>",
        f"<article class='post topic-social-media'>{_ARTICLE_TEMPLATE}</article>",
        f"<article class='story ad-free'>{_ARTICLE_TEMPLATE}</article>",
        "<article><h1>{0}</h1><p>{1}</p><section id='related-work'><p>{2}</p></section><p>{3}</p></article>",
        "<article><h1>{0}</h1><p>{1}</p><section id='search-and-rescue'><h2>{2}</h2><p>{3}</p></section></article>",
        f"<article>{_ARTICLE_TEMPLATE}<ol class='commentlist'><li><p>{_COMMENT_TEXTS[0]}</p></li><li><p>{_COMMENT_TEXTS[1]}</p></li></ol></article>",
        f"<article>{_ARTICLE_TEMPLATE}<section class='discussion'><p>{_COMMENT_TEXTS[0]}</p><p>{_COMMENT_TEXTS[1]}</p></section></article>",
        f"<article>{_ARTICLE_TEMPLATE}<section class='discussion'><h3>2 replies</h3>{_COMMENTS_HTML}</section></article>",
        f"<article>{_ARTICLE_TEMPLATE}<section class='xq'><h3>What readers say</h3>{_COMMENTS_HTML}</section></article>",
    ]
]

# Layouts modeled on common site builders.
COMMON_LAYOUTS = [
    f"<div id='page' class='hfeed site'><header id='masthead'><p class='site-title'><a>Harbour Post</a></p>{_MENU}"
    "</header><div id='primary' class='content-area'><main><article class='post-12 post type-post tag-advertising'>"
    f"<header class='entry-header'><h1>{{0}}</h1></header><div class='entry-content'>{_PARAGRAPHS_TEMPLATE}</div></article>"
    f"<div id='comments' class='comments-area'>{_COMMENTS_HTML}</div></main></div><div id='secondary'>{_LINKS}</div></div>",
    f"<div class='navbar navbar-expand-lg'>{_LINKS}</div><div class='container'><div class='row'><div class='col-8'>"
    f"{_ARTICLE_TEMPLATE}</div><div class='col-4'><h4>Archives</h4>{_LINKS}</div></div></div><div class='py-5'>Built by us</div>",
    f"<table><tr><td>{_LINKS}</td><td>{_ARTICLE_TEMPLATE}</td></tr><tr><td>Last updated in May</td></tr></table>",
    f"<div class='css-1x9'><div class='css-a1'>{_LINKS}</div><div class='css-b2'><div><h1>{{0}}</h1></div>"
    "<div><p>{1}</p></div><div><p>{2}</p></div><div><p>{3}</p></div></div><div class='css-c3'><a>Terms</a></div></div>",
    f"{_MENU}<h1>{{0}}</h1><div class='share-tools'><a>Post</a> <a>Mail</a></div>"
    f"<div id='story'>{_PARAGRAPHS_TEMPLATE}</div>{_FOOTER}",
    f"<div class='wy-grid-for-nav'><nav class='wy-nav-side'>{_LINKS}</nav><section class='wy-nav-content-wrap'>"
    f"<div class='wy-nav-content'><div role='main'>{_ARTICLE_TEMPLATE}</div>{_FOOTER}</div></section></div>",
    f"<div id='cookie-law-info-bar'><span>{_NEWSLETTER_PROMO}</span><a>Accept</a></div>{_MENU}<div class='txt'>{_ARTICLE_TEMPLATE}</div>",
    f"{_MENU}<article><h1>{{0}}</h1><p>{{1}}</p><div class='inline-newsletter'><p>{_NEWSLETTER_PROMO}</p><button>Join</button>"
    "</div><p>{2}</p><div id='div-gpt-ad-1234'>Advertisement</div><p>{3}</p></article>",
    f"{_MENU}<article>{_ARTICLE_TEMPLATE}<div class='more-stories'><h2>More stories</h2>{_LINKS}</div></article>{_FOOTER}",
    f"{_MENU}<div class='post'><h2>{{0}}</h2>{{1}}<br><br>{{2}}<br><br>{{3}}</div><div class='foot'><a>Top</a></div>",
    f"<body class='menu-open'><div class='offcanvas-menu-wrapper'>{_MENU}<div class='inner'>{_ARTICLE_TEMPLATE}</div></div>",
    f"{_MENU}<article>{_ARTICLE_TEMPLATE}</article><div class='talkback'>{_COMMENTS_HTML * 20}</div>{_FOOTER}",
    f"<header><h1>Harbour Post</h1>{_MENU}</header><div id='content'><h2>{{0}}</h2>{_PARAGRAPHS_TEMPLATE}</div>{_FOOTER}",
    f"{_MENU}<main><div class='hero-banner'><h1>{{0}}</h1></div><article>{_PARAGRAPHS_TEMPLATE}</article></main>{_FOOTER}",
    f"{_MENU}<div class='mw-body'><h1>{{0}}</h1><div class='mw-parser-output'>{_PARAGRAPHS_TEMPLATE}<div role='navigation'>{_LINKS}"
    "</div></div></div><div id='mw-footer'><ul><li>Text is available under a free licence.</li></ul></div>",
    f"{_MENU}<article><h1>{{0}}</h1><div class='paywall subscribe-only'>{_PARAGRAPHS_TEMPLATE}</div></article>{_FOOTER}",
]

# Held-out layouts of the same kind, not used to design features or training pages.
HELD_OUT_LAYOUTS = [
    f"<div id='wrapper'><div id='top'>{_LINKS}</div><div id='left'>{_LINKS}</div><div id='middle'>{_ARTICLE_TEMPLATE}</div></div>",
    f"{_MENU}<main class='gh-main'><article class='gh-article tag-news no-image'><header class='gh-article-header'>"
    f"<h1>{{0}}</h1></header><section class='gh-content'>{_PARAGRAPHS_TEMPLATE}</section></article></main>{_FOOTER}",
    f"<div class='region region-header'>{_MENU}</div><div class='region region-content'><div class='node promoted'>"
    f"<h1>{{0}}</h1><div class='field field--name-body'>{_PARAGRAPHS_TEMPLATE}</div></div></div>{_FOOTER}",
    f"{_MENU}<div class='widget Blog'><div class='post hentry'><h3 class='post-title'>{{0}}</h3><div class='post-body'>"
    f"{_PARAGRAPHS_TEMPLATE}</div></div><div class='comments'>{_COMMENTS_HTML}</div></div><div class='widget BlogArchive'>{_LINKS}</div>",
    f"<div class='flex min-h-screen'>{_MENU}<div class='prose mx-auto'>{_ARTICLE_TEMPLATE}</div><div class='w-64'>{_LINKS}</div>",
    f"<a class='skip'>Skip to content</a>{_MENU}<div itemscope><h1>{{0}}</h1><div itemprop='articleBody'>{_PARAGRAPHS_TEMPLATE}</div>"
    f"</div><div class='outbrain'><h4>Around the web</h4>{_LINKS}</div>{_FOOTER}",
    f"{_MENU}<article><h1>{{0}}</h1><div class='row'><p>{{1}}</p><p>{{2}}</p></div><aside><p>{_NEWSLETTER_PROMO}</p></aside>"
    f"<div class='row'><p>{{3}}</p></div></article>{_FOOTER}",
    f"<div class='document'><div class='bodywrapper'><div class='body' role='main'><section id='navigation-aids'>{_ARTICLE_TEMPLATE}"
    f"</section></div></div><div class='sphinxsidebar'><h3>Contents</h3>{_LINKS}</div></div>",
    f"<center><a>Home</a> | <a>News</a> | <a>Guestbook</a></center><hr>{_ARTICLE_TEMPLATE}<hr><center><a>Back to top</a></center>",
    f"{_MENU}<div class='modal fade'><p>{_NEWSLETTER_PROMO}</p><p>{_NEWSLETTER_PROMO}</p></div><section class='s1'>{_ARTICLE_TEMPLATE}</section>{_FOOTER}",
    f"{_MENU}<article>{_ARTICLE_TEMPLATE}<div class='tags'><a>harbour</a> <a>storm</a> <a>council</a></div></article>{_FOOTER}",
    f"{_MENU}<main><article>{_ARTICLE_TEMPLATE}</article><section><h2>Latest</h2><article><h3><a>How tides work</a></h3>"
    f"<p>{_NEWSLETTER_PROMO}</p></article><article><h3><a>Ten piers to see</a></h3><p>{_NEWSLETTER_PROMO}</p></article></section></main>",
    f"{_MENU}<div class='elementor'><div class='elementor-widget elementor-widget-heading'><h1>{{0}}</h1></div>"
    f"<div class='elementor-widget elementor-widget-text-editor'>{_PARAGRAPHS_TEMPLATE}</div></div>{_FOOTER}",
    f"{_MENU}<div class='artikel'>{_ARTICLE_TEMPLATE}<div class='kommentare'><h3>Kommentare</h3>{_COMMENTS_HTML * 2}</div></div>{_FOOTER}",
    f"<app-root><app-bar>{_LINKS}</app-bar><app-story>{_ARTICLE_TEMPLATE}</app-story><app-end><a>Imprint</a></app-end></app-root>",
    f"{_MENU}<ol class='crumbs'><li><a>News</a><li><a>Coast</a></ol><div class='layout with-ads'><div>{_ARTICLE_TEMPLATE}</div>"
    f"<div class='rail'><div class='ad'>Advertisement</div><h3>Most read</h3>{_LINKS}</div></div>{_FOOTER}",
]
