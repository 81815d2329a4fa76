"""Preparing training text for language models: cleaning, selecting, mixing and measuring."""
