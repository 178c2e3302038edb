SELECT word, stem FROM stems
