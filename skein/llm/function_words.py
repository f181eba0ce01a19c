"""The commonest function words of four languages."""

from __future__ import annotations

FUNCTION_WORDS = {
    "en": "the of and to in a is that it for on was be with as this by are at from or an not have which".split(),
    "de": "der die das und in zu den von mit ist des sich ein eine im nicht auf für dem auch als an es er".split(),
    "fr": "de la le et les des en un une du est que qui dans pour par sur pas au plus avec ce il se ne".split(),
    "es": "de la que el en y a los del se las por un una con no su para es al lo como más o".split(),
}
