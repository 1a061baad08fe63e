"""Invented texts for the corpus tests."""


def invented_language(rng):
    """A function that speaks random words made of this language's own syllables."""
    syllables = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 3))) for _ in range(25)]

    def speak(n):
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))
    return speak
