SELECT review_id, position, property, sentence, sentiment FROM $graded_sentences
