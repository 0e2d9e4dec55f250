-- Cleaning chain: tags, URLs, emoticons, slang, punctuation, lower case.
WITH h AS (SELECT id, regexp_replace(text, '<[^\n]*?>', '', 'g') AS t FROM tweets),
u AS (SELECT id, regexp_replace(t, 'https?://[^\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|www\.[^\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') AS t FROM h),
e AS (SELECT id, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(t, ':)', 'EMOJIsmile'), ':-)', 'EMOJIsmile'), ';d', 'EMOJIwink'), ':-E', 'EMOJIvampire'), ':(', 'EMOJIsad'), ':-(', 'EMOJIsad'), ':-<', 'EMOJIsad'), ':P', 'EMOJIraspberry'), ':O', 'EMOJIsurprised'), ':-@', 'EMOJIshocked'), ':@', 'EMOJIshocked'), ':-$', 'EMOJIconfused'), ':\', 'EMOJIannoyed'), ':#', 'EMOJImute'), ':X', 'EMOJImute'), ':^)', 'EMOJIsmile'), ':-&', 'EMOJIconfused'), '$_$', 'EMOJIgreedy'), '@@', 'EMOJIeyeroll'), ':-!', 'EMOJIconfused'), ':-D', 'EMOJIsmile'), ':-0', 'EMOJIyell'), 'O.o', 'EMOJIconfused'), '<(-_-)>', 'EMOJIrobot'), 'd[-_-]b', 'EMOJIdj'), ':''-)', 'EMOJIsadsmile'), ';)', 'EMOJIwink'), ';-)', 'EMOJIwink'), 'O:-)', 'EMOJIangel'), 'O*-)', 'EMOJIangel'), '(:-D', 'EMOJIgossip'), '=^.^=', 'EMOJIcat') AS t FROM u),
s AS (SELECT id, CASE WHEN t IS NULL THEN NULL ELSE array_to_string(list_transform(list_filter(regexp_split_to_array(t, '[\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> ''), lambda w: coalesce(MAP {'AFAIK': 'As Far As I Know', 'AFK': 'Away From Keyboard', 'ASAP': 'As Soon As Possible', 'ATK': 'At The Keyboard', 'ATM': 'At The Moment', 'A3': 'Anytime, Anywhere, Anyplace', 'BAK': 'Back At Keyboard', 'BBL': 'Be Back Later', 'BBS': 'Be Back Soon', 'BFN': 'Bye For Now', 'B4N': 'Bye For Now', 'BRB': 'Be Right Back', 'BRT': 'Be Right There', 'BTW': 'By The Way', 'B4': 'Before', 'CU': 'See You', 'CUL8R': 'See You Later', 'CYA': 'See You', 'FAQ': 'Frequently Asked Questions', 'FC': 'Fingers Crossed', 'FWIW': 'For What It''s Worth', 'FYI': 'For Your Information', 'GAL': 'Get A Life', 'GG': 'Good Game', 'GN': 'Good Night', 'GMTA': 'Great Minds Think Alike', 'GR8': 'Great!', 'G9': 'Genius', 'IC': 'I See', 'ICQ': 'I Seek you', 'ILU': 'I Love You', 'IMHO': 'In My Honest/Humble Opinion', 'IMO': 'In My Opinion', 'IOW': 'In Other Words', 'IRL': 'In Real Life', 'KISS': 'Keep It Simple, Stupid', 'LDR': 'Long Distance Relationship', 'LMAO': 'Laughing my ass off', 'LOL': 'Laughing out loud', 'LTNS': 'Long Time No See', 'L8R': 'Later', 'MTE': 'My Thoughts Exactly', 'M8': 'Mate', 'NRN': 'No Reply Necessary', 'OIC': 'Oh I See', 'PITA': 'Pain In The Ass', 'PRT': 'Party', 'PRW': 'Parents Are Watching', 'QPSA': 'Que Pasa', 'ROFL': 'Rolling On The Floor Laughing', 'ROFLOL': 'Rolling On The Floor Laughing Out Loud', 'ROTFLMAO': 'Rolling On The Floor Laughing My Ass Off', 'SK8': 'Skate', 'STATS': 'Your sex and age', 'ASL': 'Age, Sex, Location', 'THX': 'Thank You', 'TTFN': 'Ta-Ta For Now!', 'TTYL': 'Talk To You Later', 'U': 'You', 'U2': 'You Too', 'U4E': 'Yours For Ever', 'WB': 'Welcome Back', 'WTF': 'What The Fuck', 'WTG': 'Way To Go!', 'WUF': 'Where Are You From?', 'W8': 'Wait', '7K': 'Sick', ':-D': 'Laugher', 'TFW': 'That feeling when', 'MFW': 'My face when', 'MRW': 'My reaction when', 'IFYP': 'I feel your pain', 'TNTL': 'Trying not to laugh', 'JK': 'Just kidding', 'IDC': 'I don''t care', 'ILY': 'I love you', 'IMU': 'I miss you', 'ADIH': 'Another day in hell', 'ZZZ': 'Sleeping, bored, tired', 'WYWH': 'Wish you were here', 'TIME': 'Tears in my eyes', 'BAE': 'Before anyone else', 'FIMH': 'Forever in my heart', 'BSAAW': 'Big smile and a wink', 'BWL': 'Bursting with laughter', 'BFF': 'Best friends forever', 'CSL': 'Can''t stop laughing'}[upper(w)], w)), ' ') END AS t FROM e),
p AS (SELECT id, regexp_replace(t, '[!-/:-@\[-`{-~]', '', 'g') AS t FROM s)
SELECT id, lower(t) AS text_clean FROM p
