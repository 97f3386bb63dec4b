"""Default parameters of the crawl, curation, dataset and evaluation jobs.

Every job takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

# Separator between tags in the catalog's stored ``posts.tags`` text.
TAG_SPLITTER = "||"

# Posts created in this UTC year or later are not ingested.
YEAR_CUTOFF = 2024

# Tag names never used as labels: noise, requests and media-type tags.
# Compared exactly; the first entry is the empty token.
STOPLIST = (
    "",
    "&",
    "-",
    "animated",
    "animated_gif",
    "copyright_request",
    "duplicate",
    "gif",
    "me",
    "model_name",
    "model_reqeust",
    "music",
    "name_request",
    "sound",
    "source_request",
    "sourced",
    "tagme",
    "translation_request",
    "webm",
)

# Tag types whose tags are limited to ``CAP`` posts each.
CAPPED_TYPES = ("artist", "copyright", "model")

# A tag needs this many occurrences to become a label.
MIN_COUNT = 50

# Most posts a capped tag may keep.
CAP = 5000

# Seed of every random choice (sampling, splits, shuffles, augmentation).
SEED = 42

# Share of downloaded posts drawn as the validation split.
VALID_FRACTION = 0.05

# Image extensions the downloader fetches, compared case-sensitively.
ALLOWED_EXTENSIONS = ("jpeg", "jpg", "png")

# Output side of the square training images, and colour channels.
IMAGE_SIZE = 224
CHANNELS = 3

# Files whose header declares more pixels than this are refused as
# decompression bombs (twice the usual 89,478,485-pixel warning limit).
MAX_IMAGE_PIXELS = 178956970

# Number of decode chunks, and digits kept in the dataset statistics.
CHUNKS = 256
STAT_DIGITS = 4

# Feed paging: posts per page and the most pages fetched per tag.
PAGE_SIZE = 100
MAX_PAGES = 2001

# Feed pages per commit batch, and posts per download page.
PAGES_PER_BATCH = 8192
DOWNLOAD_PAGE_SIZE = 8192

# Site address used to build request URLs.
BASE_URL = "https://picboard.example"

# Bounded retries: 10 retries means 11 attempts.
MAX_RETRIES = 10

# Training feed: data-parallel ranks, nano, micro and global batch sizes.
WORLD_SIZE = 4
NANO_BATCH = 16
MICRO_BATCH = 64
GLOBAL_BATCH = 4096

# Evaluation: label space, decision threshold on the logit, epsilon.
NUM_TAGS = 64
THRESHOLD = 0.5
EPSILON = 1e-12

# Focal loss defaults and the training loss multiplier.
FOCAL_ALPHA = 0.25
FOCAL_GAMMA = 2.0
LOSS_MULTIPLIER = 256
