"""Synthetic HTML templates modeled on common site generators, held out from all tuning.

The ``title``, ``first`` and ``second`` placeholders are article content; ``other`` and ``links``
are boilerplate.
"""

PAGES = {
    "blog engine": """<body class="single postid-7"><div id="page" class="hfeed site">
        <header id="masthead" class="site-header"><p class="site-title">Daily</p>
        <nav id="site-navigation" class="main-navigation">{links}</nav></header>
        <div id="primary" class="content-area"><main id="main" class="site-main">
        <article id="post-7" class="post-7 post type-post status-publish hentry category-news">
        <header class="entry-header"><h1 class="entry-title">{title}</h1></header>
        <div class="entry-content"><p>{first}</p><p>{second}</p></div>
        <footer class="entry-footer">Posted in {links}</footer></article>
        <div id="comments" class="comments-area"><ol class="comment-list"><li class="comment even">
        <div class="comment-content"><p>{other}</p></div></ol></div></main></div>
        <div id="secondary" class="widget-area"><p>{other}</p></div></div>""",
    "wiki": """<div id="mw-head">{links}</div><div id="content" class="mw-body" role="main">
        <h1 id="firstHeading" class="firstHeading">{title}</h1><div id="bodyContent">
        <div class="mw-parser-output"><p>{first}</p><p>{second}</p></div>
        <div id="catlinks" class="catlinks">{links}</div></div></div>
        <div id="mw-navigation"><h2>Navigation menu</h2>{links}</div>
        <div id="footer" role="contentinfo"><ul><li>{other}</ul></div>""",
    "manual": """<div class="related" role="navigation">{links}</div><div class="document">
        <div class="documentwrapper"><div class="bodywrapper"><div class="body" role="main">
        <section id="rivers-rise"><h1>{title}</h1><p>{first}</p><section id="menu-options">
        <p>{second}</p></section></section></div></div></div>
        <div class="sphinxsidebar" role="navigation"><h3>Contents</h3>{links}</div></div>
        <div class="footer">&copy; Daily</div>""",
    "grid framework": """<nav class="navbar navbar-expand-lg">{links}</nav>
        <div class="container mt-5"><div class="row"><div class="col-lg-8">
        <h1 class="fw-bolder mb-1">{title}</h1><p class="lead">{first}</p>
        <p class="fs-5 mb-4">{second}</p></div><div class="col-lg-4"><div class="card mb-4">
        <div class="card-header">Categories</div><div class="card-body">{links}</div></div></div>
        </div></div><footer class="py-5 bg-dark"><p>&copy; Daily</p></footer>""",
    "hashed classes": """<div id="root"><div class="css-1x9k2"><header class="css-8h2j">{links}
        </header><main class="css-q71b"><article class="css-0pz3"><h1 class="css-e4t">{title}</h1>
        <div class="css-53u6"><p class="css-at9m">{first}</p></div><div class="css-53u6">
        <p class="css-at9m">{second}</p></div></article></main>
        <footer class="css-77yw">{other}</footer></div></div>""",
    "news": """<div class="cookie-consent__banner"><p>{other}</p><button>OK</button></div>
        <div class="masthead">{links}</div><div class="story"><h1 class="story__headline">{title}
        </h1><div class="share-tools">{links}</div><div class="story__body"><p>{first}</p>
        <div class="ad-slot ad-slot--inline">Advertisement</div><p>{second}</p></div></div>
        <div class="most-read"><h2>Most read</h2><ol><li>{links}</ol></div>""",
    "components": """<app-root><app-header>{links}</app-header><app-article><h1>{title}</h1>
        <p>{first}</p><p>{second}</p></app-article><app-comments><p>{other}</p></app-comments>
        <app-footer><p>&copy; Daily</p></app-footer></app-root>""",
    "old style": """<center><table width="600"><tr><td bgcolor="navy">{links}</td></tr><tr><td>
        <h2>{title}</h2><font size="2">{first}<br><br>{second}</font></td></tr>
        <tr><td><hr><small>Last updated in May</small></td></tr></table></center>""",
    "static site": """<header class="site-header"><h1><a href="/">Daily</a></h1>{links}</header>
        <div class="page-content"><div class="wrapper"><div class="post">
        <h2 class="post-title">{title}</h2><div class="post-content"><p>{first}</p><p>{second}</p>
        </div></div></div></div><footer class="site-footer"><p>{other}</p></footer>""",
    "content manager": """<div id="header"><div id="site-slogan">News for all</div>{links}</div>
        <div id="main-wrapper"><div class="region region-content"><h1 class="page-header">{title}
        </h1><div class="node node-article"><div class="field field-name-body"><p>{first}</p>
        <p>{second}</p></div></div></div><div class="region region-sidebar-first">
        <div class="block"><h2>About</h2><p>{other}</p></div></div></div>""",
    "newsletter": """<div class="main-menu">{links}</div><article class="typography single-post">
        <div class="post-header"><h1 class="post-title">{title}</h1></div>
        <div class="available-content"><div class="body markup"><p>{first}</p>
        <div class="subscribe-widget"><p>Get new posts by mail.</p></div><p>{second}</p></div></div>
        </article><div class="comments-section"><div class="comment"><p>{other}</p></div></div>""",
    "utility classes": """<div class="sticky top-0 flex">{links}</div>
        <div class="mx-auto max-w-3xl px-4"><h1 class="text-3xl font-bold">{title}</h1>
        <div class="prose prose-lg"><p>{first}</p><p>{second}</p></div></div>
        <div role="dialog" class="fixed bottom-0"><p>We use cookies.</p></div>
        <footer class="text-sm">{other}</footer>""",
}
