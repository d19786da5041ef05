from hypothesis import settings

# Disable deadlines because load from Spark makes per-example timings unreliable.
settings.register_profile("corpus", deadline=None, derandomize=True)
settings.load_profile("corpus")
