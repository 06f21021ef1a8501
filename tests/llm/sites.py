"""Held-out pages modeled on common site layouts, independent of the synthetic page generator.

All pages are fictional test data. Each main-content block is prefixed with the marker ¶.
"""

from sparseatoms.llm.extraction.blocks import extract_leaf_blocks


def labelled(site: str) -> tuple[str, list[bool]]:
    return site.replace("¶", ""), [
        block.text.startswith("¶") for block in extract_leaf_blocks(site)
    ]


HELD_OUT_SITES = [
    """<div id="page" class="hfeed site"><a class="skip-link" href="#content">Skip to content</a>
    <header id="masthead"><h1 class="site-title"><a href="/">Slow Oven</a></h1>
    <p class="site-description">Notes from a small kitchen</p></header>
    <div id="primary" class="content-area"><main id="main">
    <article class="post-41 post type-post status-publish category-cookies tag-share">
    <header class="entry-header"><h1 class="entry-title">¶Oat cookies that stay soft</h1>
    <div class="entry-meta"><span class="posted-on">4 March</span> by <a href="/a">Kim</a></div>
    </header><div class="entry-content">
    <p>¶Most oat cookies turn hard by the second day, and for years I took that for a law of nature.
    It is really a matter of sugar and of patience.</p><h2 class="wp-block-heading">¶What you
    need</h2>
    <ul><li>¶200 g rolled oats<li>¶120 g dark sugar<li>¶One egg</ul>
    <p>¶Let the dough rest overnight, so that the oats can drink before they go into the oven.</p>
    <div class="sharedaddy"><h3 class="sd-title">Share this:</h3><ul><li><a href="/m">Mail</a></ul>
    </div></div><footer class="entry-footer">Posted in <a href="/c">Baking</a></footer></article>
    <div id="comments" class="comments-area"><h2 class="comments-title">One thought on this</h2>
    <ol class="comment-list"><li><article class="comment-body"><footer class="comment-meta">Ana
    says:
    </footer><div class="comment-content"><p>I made these twice in one week and the second batch,
    with a pinch more salt, was gone before it had
    cooled.</p></div></article></ol></div></main></div>
    <aside id="secondary" class="widget-area"><section class="widget"><h2>About</h2>
    <p>I bake on weekends and write about it on Mondays.</p></section></aside></div>""",
    """<div class="wy-grid-for-nav"><nav class="wy-nav-side"><p class="caption">Contents</p>
    <ul><li><a href="/i">Installing</a><li><a href="/c">Configuration</a></ul></nav>
    <section class="wy-nav-content-wrap"><div class="wy-nav-content">
    <div role="navigation"><a href="/">Docs</a> » Configuration</div>
    <div role="main" class="document"><section id="configuration"><h1>¶Configuration</h1>
    <p>¶Settings are read from a file in the working directory, and each of them can be replaced on
    the command line.</p><section id="search-paths"><h2>¶Search paths</h2>
    <p>¶Folders are searched in the order in which they are listed.</p>
    <div class="highlight"><pre>¶paths = ["lib", "vendor"]</pre></div></section>
    <section id="login-and-cookies"><h2>¶Login and cookies</h2>
    <p>¶A session is kept in a signed cookie, which expires after an hour without a request.</p>
    </section></section></div><footer><a href="/n" class="btn">Next</a>
    <p>© Copyright 2022, the authors.</p></footer></div></section></div>""",
    """<div id="top-bar"><a href="/s">Subscribe</a> <a href="/l">Sign in</a></div>
    <div class="l-page l-page--with-rail"><div class="l-main"><div class="c-story">
    <div class="c-story__header"><h1 class="c-story__headline">¶Ferry resumes after storm</h1>
    <p class="c-story__byline">By J. Okoro, transport reporter</p></div>
    <div class="c-story__body"><p>¶The island ferry sailed again on Tuesday, four days after a storm
    tore the landing stage from its moorings.</p>
    <div class="c-ad c-ad--inline"><span>Advertisement</span></div>
    <p>¶Shops had run out of milk and bread by Sunday.</p>
    <blockquote><p>¶“We have never been cut off for so long,” the harbour master
    said.</p></blockquote>
    <p>¶Repairs are expected to last until spring, and a floating pier will serve until then.</p>
    </div></div></div><div class="l-rail"><h2>Most read</h2><ol><li><a href="/1">School to close</a>
    <li><a href="/2">Council raises rates for the third year</a></ol></div></div>
    <div class="c-footer"><p>All content is the property of the publisher.</p></div>""",
    """<div id="kopfbereich"><div id="logo">Stadtanzeiger</div><ul id="hauptnavigation">
    <li><a href="/p">Politik</a><li><a href="/k">Kultur</a></ul></div><div id="inhalt">
    <h1>¶Neue Brücke eröffnet</h1><p class="vorspann">¶Nach drei Jahren Bauzeit ist die Brücke über
    den Kanal seit gestern für Fußgänger und Radfahrer frei.</p>
    <p>¶Die Kosten lagen am Ende knapp unter der Schätzung, was im Rathaus niemand erwartet
    hatte.</p>
    <div class="werbeblock">Jetzt drei Monate kostenlos lesen</div>
    <p>¶Autos müssen weiterhin den Umweg nehmen.</p><div id="kommentarbereich"><h3>2 Kommentare</h3>
    <div class="eintrag"><b>Jo</b><p>Endlich! Der Umweg hat mich jeden Morgen zehn Minuten gekostet.
    </p></div><div class="eintrag"><b>Uli</b><p>Und wer bezahlt die
    Beleuchtung?</p></div></div></div>
    <div id="fussbereich"><a href="/i">Impressum</a> | <a href="/d">Datenschutz</a></div>""",
    """<form name="form1" id="form1"><div id="ctl00_Header"><div class="menu"><a href="/">Home</a>
    <a href="/s">Services</a></div></div><div id="ctl00_ContentPlaceHolder1_pnlBody">
    <h1><span id="ctl00_lblTitle">¶Waste collection over the holidays</span></h1>
    <p>¶Bins that are due on a public holiday will be emptied on the next working day, and all later
    collections in that week move by one day.</p><table class="grid"><tr><th>¶Usual day<th>¶New day
    <tr><td>¶Monday<td>¶Tuesday</table><p>¶Please put your bin out by seven in the
    morning.</p></div>
    <div id="ctl00_Footer">Copyright 2019 District Council. All rights reserved.</div></form>""",
    """<div id="__next"><div class="css-1x9"><header class="css-k2"><a href="/">fieldnotes</a>
    <button>Get started</button></header><main class="css-p0"><article class="css-7ab">
    <div class="css-3c"><h1 class="css-h">¶Why we stopped estimating</h1></div>
    <div class="css-3d"><div><p class="css-t">¶For two years we gave every task a number, and
    for two
    years the numbers told us nothing that a plain count would not have.</p></div>
    <div><h2 class="css-u">¶Counting instead</h2></div><div><p class="css-t">¶We now cut work until
    each piece fits in a day, and count the pieces.</p></div></div></article>
    <div class="css-9z"><h3>More from fieldnotes</h3><div><a href="/x">A year of short meetings</a>
    </div></div></main><footer class="css-f"><a href="/t">Terms</a></footer></div></div>""",
    """<header class="journal-banner"><a href="/">Journal of Field Ecology</a></header>
    <div class="columns two-col-sidebar"><article class="research-article">
    <h1>¶Nest sites of urban swifts</h1><section id="abstract"><h2>¶Abstract</h2>
    <p>¶We surveyed 412 buildings over three summers and found nests in one of every nine,
    nearly all
    of them under roofs built before 1960.</p></section><section id="social-behaviour">
    <h2>¶Social behaviour</h2><p>¶Pairs nested closer together than chance would explain.</p>
    <figure><img src="f1.png"><figcaption>¶Figure 1. Distances between nests.</figcaption></figure>
    </section><section id="responses-to-renovation"><h2>¶Responses to renovation</h2>
    <p>¶Where a roof was sealed, the birds rarely came back to the same
    street.</p></section></article>
    <aside class="article-tools"><a href="/pdf">Download PDF</a><p>Cited by 12</p></aside></div>
    <div class="cc-window" role="dialog">This site uses cookies to count visits.<button>OK</button>
    </div>""",
    """<table width="100%"><tr><td colspan="2"><font size="6">Radio Club</font><tr><td valign="top">
    <a href="a.htm">News</a><br><a href="b.htm">Meetings</a><br><a href="c.htm">Links</a>
    <td><h2>¶Building a loop antenna</h2><p>¶A loop of copper pipe one metre across will bring in
    stations that a long wire loses in the noise of the town.<p>¶The capacitor is the only
    costly part,
    and an old receiver will give you one for nothing.<p>¶Keep all joints short and solder them
    well.
    <tr><td colspan="2"><center><small>Last updated 2 June 2004. <a href="m.htm">Webmaster</a>
    </small></center></table>""",
    """<div class="navbar"><a href="/">Almanac</a></div><div id="content" class="mw-body"
    role="main">
    <h1 id="firstHeading">¶Salt marsh</h1><div id="bodyContent"><div class="mw-parser-output">
    <p>¶A <b>salt marsh</b> is a <a href="/w">wetland</a> between land and open <a href="/s">sea</a>
    that the tides flood regularly, and where only plants that bear salt can grow.</p>
    <div id="toc" class="toc" role="navigation"><h2>Contents</h2><ul><li><a href="#f">1
    Formation</a>
    </ul></div><h2><span class="mw-headline" id="Formation">¶Formation</span></h2>
    <p>¶Mud settles where the water is slow, and the first plants slow it further.</p></div>
    <div id="catlinks" class="catlinks"><a href="/c">Categories</a>: <a href="/d">Coasts</a></div>
    </div></div><div id="footer"><ul><li>This page was last edited on 9 May.</ul></div>""",
    """<div class="header-outer"><h1 class="title">Two wheels north</h1></div>
    <div class="main-outer"><div class="blog-posts hfeed"><h2 class="date-header">Sunday, 8
    July</h2>
    <div class="post hentry"><h3 class="post-title entry-title"><a href="/d9">¶Day nine:
    rain</a></h3>
    <div class="post-body entry-content">¶It rained from breakfast until the border, and then
    it rained
    in another language.<br><br>We dried the tent in a bus shelter and rode on.</div>
    <div class="post-footer">Posted by Sam at 21:14</div></div><div class="comments" id="comments">
    <h4>1 comment:</h4><dl id="comments-block"><dt class="comment-author">Lee said...
    <dd class="comment-body"><p>The forecast for the coast is better, so keep
    going!</dl></div></div>
    </div><div class="column-right-outer"><aside><div class="sidebar section"><h2>Blog archive</h2>
    <ul><li><a href="/7">July</a> (9)</ul></div></aside></div>""",
]
