-- Emoticons replaced in dictionary order.
SELECT id, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(text, ':)', 'EMOJIsmile'), ':-)', 'EMOJIsmile'), ';d', 'EMOJIwink'), ':-E', 'EMOJIvampire'), ':(', 'EMOJIsad'), ':-(', 'EMOJIsad'), ':-<', 'EMOJIsad'), ':P', 'EMOJIraspberry'), ':O', 'EMOJIsurprised'), ':-@', 'EMOJIshocked'), ':@', 'EMOJIshocked'), ':-$', 'EMOJIconfused'), ':\', 'EMOJIannoyed'), ':#', 'EMOJImute'), ':X', 'EMOJImute'), ':^)', 'EMOJIsmile'), ':-&', 'EMOJIconfused'), '$_$', 'EMOJIgreedy'), '@@', 'EMOJIeyeroll'), ':-!', 'EMOJIconfused'), ':-D', 'EMOJIsmile'), ':-0', 'EMOJIyell'), 'O.o', 'EMOJIconfused'), '<(-_-)>', 'EMOJIrobot'), 'd[-_-]b', 'EMOJIdj'), ':''-)', 'EMOJIsadsmile'), ';)', 'EMOJIwink'), ';-)', 'EMOJIwink'), 'O:-)', 'EMOJIangel'), 'O*-)', 'EMOJIangel'), '(:-D', 'EMOJIgossip'), '=^.^=', 'EMOJIcat') AS text_out FROM tweets
