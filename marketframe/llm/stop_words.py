"""Stop words, whose proportion in a text distinguishes prose from lists, menus and noise."""

# The most frequent words of each language, in alphabetical order.
_STOP_WORDS_BY_LANGUAGE = {
    "en": """a an and are as at be been but by can for from had has have he his i if in is it its not
        of on or she that the their there they this to was we were which will with you""",
    "de": """aber als an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich
        im in ist mit nach nicht oder sich sie sind und von war wie wird zu""",
    "fr": """à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas
        plus pour que qui se son sont sur un une vous""",
    "es": """a al como con de del el en es esta este ha la las le lo los más no o para pero por que se
        sin su sus un una y""",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
