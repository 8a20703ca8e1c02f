"""Article, editor, category and daily reports over a raw revision log."""

# Label in the first column of summary rows, so summaries from several logs can be unioned. It is not a filter.
YEAR_LABEL = 2015
