"""Byte-pair encoding (BPE): tokenization, decoding and prefix token counts."""
