"""End-to-end studies: draws, summaries and estimates built from operators."""
