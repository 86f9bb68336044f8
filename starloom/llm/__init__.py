"""Operations that prepare text for language-model training: filters, duplicate removal, tokens and packing."""
