"""Text and embedding jobs for building training corpora."""
