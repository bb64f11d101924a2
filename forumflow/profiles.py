"""Fixed per-profile values: source names, canonical URL forms, keys and selectors.

The four profiles are the feed shapes the crawler captures: ``articles`` (category feeds
of JSON listings with JSON or HTML detail pages), ``board`` (an HTML board with HTML
detail pages), ``questions`` and ``posts`` (JSON feeds without detail pages).
"""

ARTICLES = "articles"
BOARD = "board"
QUESTIONS = "questions"
POSTS = "posts"
JSON_LIST_SOURCES = (ARTICLES, QUESTIONS, POSTS)

KINDS = ("list", "detail_json", "detail_html", "home")

# Canonical post URLs.
ARTICLE_URL_PREFIX = "https://forum-a.example/articles/"
ARTICLE_DETAIL_JSON_URL = "https://forum-a.example/_next/data/{build}/articles/{id}.json"
BOARD_HOST = "https://board-b.example"
BOARD_POST_URL_PREFIX = "https://board-b.example/xe/index.php?mid=jobqna&document_srl="

# Article bodies: key names tried in order on a post object (case matters), the keys
# tried on an object value, and the containers of the page props tried in order.
CONTENT_KEYS = ("content", "contentText", "contentHtml", "contentHTML", "contentMarkdown", "mdxSource")
CONTENT_SUBKEYS = ("value", "html", "text", "body", "content")
CONTENT_CONTAINERS = ("result", "article", "data", "post", "question", "initialData")

# Board date texts that are relative to the crawl's clock: minutes ago, hours ago,
# days ago, just now, today.
RELATIVE_DATE_MARKERS = ("분 전", "시간 전", "일 전", "방금", "오늘")

# Board detail counter labels, tested by substring in this order ("비추천" contains "추천"):
# views, dissent, assent, comments.
COUNTER_LABELS = (("조회", "views"), ("비추천", "dissent"), ("추천", "assent"), ("댓글", "comments"))

# Board listing rows whose class contains one of these are notices or headers.
BOARD_SKIP_ROW_CLASSES = ("notice", "head", "bd_hd")

# Page count assumed for the board when page 1 shows no usable pagination link, and the
# link value from which a discovered count is considered absurd.
BOARD_FALLBACK_PAGES = 1100
BOARD_ABSURD_PAGES = 5000

# Board crawler saves its progress after every this many pages.
BOARD_SAVE_EVERY = 10

# Export column order per profile.
EXPORT_COLUMNS = {
    ARTICLES: ("title", "url", "category", "author", "created_at", "views", "assent", "dissent",
               "comments", "tags", "content_text", "crawled_at"),
    BOARD: ("title", "url", "category", "date", "views", "assent", "dissent", "comments", "tags",
            "content_text", "crawled_at"),
    QUESTIONS: ("id", "title", "description", "author", "author_headline", "answer_count",
                "like_count", "view_count", "created_at"),
    POSTS: ("id", "title", "description", "author", "author_headline", "comment_count",
            "like_count", "view_count", "save_count", "created_at"),
}

# Counter columns per profile, as they are called in the record tables.
COUNTER_COLUMNS = {
    ARTICLES: ("views", "assent", "dissent", "comments"),
    BOARD: ("views", "assent", "dissent", "comments"),
    QUESTIONS: ("answer_count", "like_count", "view_count"),
    POSTS: ("comment_count", "like_count", "view_count", "save_count"),
}
