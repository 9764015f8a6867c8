"""Constants for the values emitted by the site's event tracker and assignment service."""

# Sentinel for a missing id in every id column.
NIL_UUID = "00000000-0000-0000-0000-000000000000"

# Sections of the site.
AUTOPARTS = "autoparts"
REALTY = "realty"
SECTIONS = (AUTOPARTS, REALTY)

# Event types. Every section tracks the first three; the others are specific to realty.
PAGE_VIEW = "page_view"
CLICK = "listing_click"
CONTACT = "contact_seller"
FAVORITE = "favorite_add"
SEARCH = "search"
FILTER = "filter_apply"
PUBLISH = "listing_publish"
FUNNEL_EVENTS = (PAGE_VIEW, CLICK, CONTACT)
REALTY_EVENTS = (FAVORITE, SEARCH, FILTER, PUBLISH)
EVENT_TYPES = FUNNEL_EVENTS + REALTY_EVENTS
EVENTS_WITHOUT_LISTING = (PAGE_VIEW, SEARCH, FILTER)

# Visitor types. Only trackable visitors can be identified across visits.
REGISTERED = "registered"
COOKIE = "cookie"
ANONYMOUS = "anonymous"
TRACKABLE_USER_TYPES = (REGISTERED, COOKIE)
USER_TYPES = (REGISTERED, COOKIE, ANONYMOUS)

# Experiment groups.
CONTROL = "control"
TREATMENT = "treatment"
UNASSIGNED = "none"
ARMS = (CONTROL, TREATMENT)

MOBILE = "mobile"
